"""Secret scan with a learned filter for false positives.

Strings that could be credentials are taken from whole texts together with the
words before them: long strings as keys have them, and whatever is given as the
value of a password, token or the like or as the password in a URL.  A random forest trained on labelled findings then judges
length, character transitions, how much of the string dictionary words cover,
whether it looks like a path, and the neighbouring words.  The dictionary is
counted from the documents themselves, so it speaks their languages.
Everything runs as built-in functions inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from tickframe.llm.secret_findings import PLAIN_WORDS, labelled_findings
from tickframe.llm.storage import ROW_ID, numbered, saved

#: A candidate wherever it stands: 12 or more characters of keys, hashes and paths, one of them a digit.
CANDIDATE = r"^(?=[^0-9]*[0-9])[A-Za-z0-9+/_.\-]{12,}$"
#: What separates words, names and quoted values.
BREAK = r"\s\"'`,;:=()<>\[\]{}|&$#%*!?"
SEPARATORS = f"[{BREAK}]+"
CREDENTIAL = r"(?i:passw|passphrase|pwd|token(?!i[sz])|secret(?!ar)|api[_-]?key|credential|auth(?!or|entic)|bearer|private)"
CREDENTIAL_WORDS = f"{CREDENTIAL}|://"
#: The start of a URL up to the password in it; digits before a path are a port.
URL_HEAD = r"[A-Za-z][\w+.\-]*+://[^\s/?#@:\"'<>]*+:(?![0-9]{1,5}[/?#])"
#: A name that speaks of a credential, and what leads from it to the value; URLs are looked at by themselves.
VALUE_HEAD = (rf"[^{BREAK}]*?{CREDENTIAL}[^{BREAK}]*+(?:[\"'`\])]*+[ \t]*+(?:=>|:=|={{1,3}}|:|is\b)[ \t]*+|[ \t]++(?=[^\s0-9]*+[0-9]))"
              r"(?![\"'`]?[A-Za-z][\w+.\-]*+://)")
#: An unquoted value goes on after a comma, semicolon or ampersand unless a space or another name follows.
_PLAIN = r"[^\s\"'`<>,;&]"
VALUE = (r"(?:\"[^\"\\\n]*+(?:\\.[^\"\\\n]*+)*+\"|'[^'\n]++'|`[^`\n]++`|"
         rf"[\"'`]?{_PLAIN}++(?:[,;&](?!\s|$|[\w.\-]++\s*+[=:]){_PLAIN}*+)*+)")
#: In the password of a URL an @ counts only if another one follows before the path.
URL_VALUE = r"[^\s\"'<>@]++(?:@(?=[^\s/\"'<>@]*+@)[^\s\"'<>@]*+)*+@"
#: One word, or a whole credential with its value.
TOKEN = f"{URL_HEAD}{URL_VALUE}|{VALUE_HEAD}{VALUE}|[^{BREAK}]+"
#: Every text with a candidate has a digit next to five characters of keys, speaks of a credential or holds a URL.
HINT = rf"[0-9][A-Za-z0-9+/_.\-]{{5}}|[A-Za-z0-9+/_.\-]{{5}}[0-9]|://|{CREDENTIAL}"
#: Secrets from this length on are masked wherever they stand in a text, shorter ones only where they are given as a value.
DISTINCTIVE = 12
HARMLESS_WORDS = r"(?i)commit|sha\d|md5|checksum|hash|version|number|order|file|uuid|^id$|see"
#: What stands for a value without being one: variables, templates, calls and rows of one sign.
PLACEHOLDER = r"^[$%]?[({\[<]|^\$[A-Za-z_]+$|^(.)\1*$|\w\(|\w\[|^(?i:none|null|nil|true|false|str|string|required|optional|redacted|undefined)$"
ISSUED = r"^(AKIA|ASIA|ghp_|gho_|sk_live_|xox[bp]-|AIza)"
#: Words that names of files, settings and placeholders hold, whatever language the texts are in.
NAME_WORDS = ("beta changeme example file house image images jpg lib module packages password photo python release site test the "
              "token user usr version").split()
#: The dictionary has the words found in most documents, so many at most, each in at least so many documents.
DICTIONARY_WORDS, WORD_DOCUMENTS = 4096, 10


def common_words(docs: DataFrame, limit: int = DICTIONARY_WORDS, min_documents: int = WORD_DOCUMENTS) -> list[str]:
    """The ``limit`` words that most documents hold, in lower case, the most common first; equally common ones by code point."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}+"), F.lit(0)))
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    return [row.word for row in counted.orderBy(F.desc("n"), "word").limit(limit).collect()]


def _features(dictionary: list[str]) -> dict[str, Column]:
    text, length = F.col("finding"), F.length("finding")
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    # Names join words with capitals or signs.
    parts = F.regexp_extract_all(text, F.lit(r"\p{Lu}?\p{Ll}++|[\p{L}&&[^\p{Ll}]]++"), F.lit(0))
    covered = F.array_join(F.filter(parts, lambda part: F.lower(part).isin(dictionary)), "")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    def says(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")

    return {
        "length": length.cast("double"), "transitions": share(changes), "digits": share("[0-9]"), "hex": share("[0-9a-f]"),
        "capitals": share("[A-Z]"), "covered": F.length(covered) / length, "slashes": share("[/.]"),
        "dashes": share("-"), "issued": says("finding", ISSUED), "credential": says("before", CREDENTIAL_WORDS),
        "credential_2": says("before_2", CREDENTIAL_WORDS), "harmless": says("before", HARMLESS_WORDS),
        "harmless_2": says("before_2", HARMLESS_WORDS), "signs": share(r"[^A-Za-z0-9/._\-\s]"), "spaces": share(r"\s"),
        "placeholder": says("finding", PLACEHOLDER),
    }


def train(findings: DataFrame, dictionary: list[str], seed: int = 7) -> PipelineModel:
    """A random forest for ``finding, before_2, before, label`` (1: a secret)."""
    features = _features(dictionary)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=7, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), forest]).fit(
        findings.withColumns(features))


def _places(token: Column, position: Column) -> Column:
    """The candidates in one token: ``i, word, head``, where ``head`` leads to the value of a credential."""
    head = F.regexp_extract(token, f"^(?:{URL_HEAD}|{VALUE_HEAD}[\"'`]?)", 0)
    value = F.substr(token, F.length(head) + 1)
    value = (F.when(head.rlike("://"), F.regexp_replace(value, "@$", ""))
             .when(head.rlike("[\"'`]$"), F.regexp_replace(value, "[\"'`]$", "")).otherwise(F.rtrim(value, F.lit(".)]}"))))
    # A value may be a sentence or a header with a key in it, so its words are candidates too.
    inner = F.filter(F.split(value, SEPARATORS), lambda w: F.rtrim(w, F.lit(".")).rlike(CANDIDATE) & (F.rtrim(w, F.lit(".")) != value))
    given = F.concat(F.array(F.struct(position.alias("i"), value.alias("word"), head.alias("head"))),
                     F.transform(F.array_distinct(inner), lambda w: F.struct(
                         position.alias("i"), F.rtrim(w, F.lit(".")).alias("word"), head.alias("head"))))
    alone = F.array(F.struct(position.alias("i"), F.rtrim(token, F.lit(".")).alias("word"), F.lit("").alias("head")))
    return F.when(token.rlike(f"[{BREAK}]"), F.filter(given, lambda x: x["word"] != "")).otherwise(alone)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, position, finding, before_2, before, head`` for every string that could be a secret.

    ``head`` is the text from the name of a credential to its value, or empty.
    """
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    places = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("i"), w.alias("token"))),
                      lambda x: x["token"].rlike(f"[{BREAK}]") | F.rtrim(x["token"], F.lit(".")).rlike(CANDIDATE))

    def word(back: int) -> Column:
        return F.coalesce(F.regexp_extract(F.get("words", F.col("at.i") - back), f"[^{BREAK}]+(?=[{BREAK}]*$)", 0), F.lit(""))

    name = F.regexp_extract("found.head", rf"^{URL_HEAD}|^[^{BREAK}]+", 0)
    given = F.col("found.head") != ""
    return (docs.where(F.col("text").rlike(HINT)).select("doc_id", tokens.alias("words"))
            .select("doc_id", "words", F.explode(places).alias("at"))
            .select("doc_id", word(2).alias("word_2"), word(1).alias("word_1"), F.explode(_places(F.col("at.token"), F.col("at.i"))).alias("found"))
            .select("doc_id", F.col("found.i").alias("position"), F.col("found.word").alias("finding"),
                    F.when(given, F.col("word_1")).otherwise(F.col("word_2")).alias("before_2"),
                    F.when(given, name).otherwise(F.col("word_1")).alias("before"), F.col("found.head").alias("head")))


def _judged(docs: DataFrame, findings: DataFrame | None, min_probability: float) -> DataFrame:
    common = common_words(docs)
    if len(common) < len(PLAIN_WORDS):
        common += PLAIN_WORDS
    dictionary = list(dict.fromkeys(common + NAME_WORDS))
    model = train(saved(labelled_findings(docs.sparkSession, common) if findings is None else findings, "secret-findings"), dictionary)
    judged = model.transform(candidates(docs.select("doc_id", "text")).withColumns(_features(dictionary)))
    return (judged.withColumn("probability", vector_to_array("probability")[1])
            .withColumn("is_secret", F.col("probability") >= min_probability))


def scan(docs: DataFrame, findings: DataFrame | None = None, min_probability: float = 0.5) -> DataFrame:
    """``doc_id, position, finding, before, probability, is_secret`` for every candidate in ``docs``.

    ``position`` counts words from 0, a credential with its value as one.  ``findings`` are the
    labelled examples to learn from (by default the built-in ones).  Null and
    empty texts have no candidates; repeated rows report theirs each.
    """
    return _judged(docs, findings, min_probability).select("doc_id", "position", "finding", "before", "probability", "is_secret")


def _masked(text: Column, secret: Column, mask: str) -> Column:
    """``text`` without one secret: everywhere if it is distinctive, otherwise only as the value of its credential."""
    def literal(part: Column) -> Column:
        return F.concat(F.lit(r"\Q"), F.replace(part, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))

    # What follows must not belong to a longer value.
    given = F.concat(F.lit("("), literal(secret["head"]), F.lit(")"), literal(secret["finding"]),
                     F.lit(r"(?![.)\]}]*+[^\s\"'`<>,;&@.)\]}])"))
    return F.when(F.length(secret["finding"]) >= DISTINCTIVE, F.replace(text, secret["finding"], F.lit(mask))).otherwise(
        F.regexp_replace(text, given, F.lit("$1" + mask.replace("\\", r"\\").replace("$", r"\$"))))


def redacted(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other rows and columns stay as they are."""
    names, docs = docs.columns, numbered(docs)
    secrets = (_judged(docs.select(F.col(ROW_ID).alias("doc_id"), "text"), None, 0.5).where("is_secret").groupBy(F.col("doc_id").alias("secret_doc"))
               .agg(F.array_sort(F.collect_set(F.struct("finding", F.when(F.length("finding") < DISTINCTIVE, F.col("head")).otherwise("").alias("head")))).alias("found_secrets")))
    # Longest first, so that a secret inside a longer one does not split it.
    ordered = F.array_sort("found_secrets", lambda a, b: F.length(b["finding"]) - F.length(a["finding"]))
    text = F.aggregate(ordered, F.col("kept.text"), lambda text, secret: _masked(text, secret, mask))
    rows = (docs.select(ROW_ID, F.struct(*[F.col(f"`{c}`") for c in names]).alias("kept"))
            .join(saved(secrets, "secrets"), F.col(ROW_ID) == F.col("secret_doc"), "left"))
    text = F.when(F.col("secret_doc").isNull(), F.col("kept.text")).otherwise(text)
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in names else {})
    return rows.select(*[changed.get(c, F.col(f"kept.`{c}`")).alias(c) for c in names])
