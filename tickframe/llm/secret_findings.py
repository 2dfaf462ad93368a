"""Labelled findings for the secret scan: strings in context, and whether they are secrets.

All examples are made up by rule.  Hashes of row numbers stand for random
strings; each template puts them into a form and a context that secrets, or
harmless look-alikes, have in real text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _hex(n: int) -> Column:
    return F.substring(F.sha2(F.concat(F.lit("hex"), F.col("id").cast("string")), 512), 1, n)


def _letters(n: int) -> Column:
    digest = F.unhex(F.sha2(F.concat(F.lit("b64"), F.col("id").cast("string")), 512))
    return F.substring(F.regexp_replace(F.base64(digest), r"[^A-Za-z0-9]", "k"), 1, n)


def _number(n: int) -> Column:
    return F.rpad(F.abs(F.xxhash64("id")).cast("string"), n, "7")


#: Words for the examples where no documents supply them.
PLAIN_WORDS = "the house river then with people under answer about small turned morning letter example test version".split()


def labelled_findings(spark: SparkSession, words: list[str], each: int = 150) -> DataFrame:
    """``finding, before_2, before, label``: ``each`` examples per template, with ``words`` for the words of prose in them."""
    def prose(seed: int) -> Column:
        return F.get(F.split(F.lit(" ".join(words)), " "), F.pmod(F.hash(F.lit(seed), "id"), F.lit(len(words))))

    said = [F.lit(x) for x in ("my", "export", "config", "const", "set")]
    lead = F.get(F.array(*said), F.pmod(F.hash("id"), F.lit(len(said))))
    uuid = F.regexp_replace(_hex(32), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    url = F.concat(F.lit("postgres://"), prose(1), F.lit(":"))
    name = F.get(F.array(*map(F.lit, ("password", "db_password", "token", "secret", "pwd"))), F.pmod(F.hash(F.lit(9), "id"), F.lit(5)))
    lower = F.translate(_hex(9), "0123456789", "ghkmnpqrtw")
    signs = F.concat(_letters(4), F.lit("$"), F.substring(_hex(9), 5, 3), F.lit("!"))
    templates = [
        # Values of any length and with any characters, given to a name or in a URL.
        (1, _letters(7), lead, name), (1, lower, lead, name), (1, signs, prose(1), name), (1, F.concat(signs, F.lit("#%"), lower), lead, name),
        (1, F.concat(F.initcap(prose(3)), _number(3), F.lit("!")), lead, name), (1, F.concat(prose(3), _number(1)), lead, name),
        (1, _number(6), lead, F.lit("password")), (1, F.concat(_letters(3), F.lit("8Q~"), _letters(34)), lead, F.lit("client_secret")),
        (1, _letters(12), prose(2), url), (1, lower, prose(2), url), (1, signs, prose(2), url), (1, F.concat(prose(3), _number(1)), prose(2), url),
        (0, prose(3), lead, name), (0, F.concat_ws(" ", *[prose(i) for i in range(3, 9)]), lead, name),
        (0, F.concat(F.lit("${"), F.upper(prose(3)), F.lit("_TOKEN")), lead, name), (0, F.concat(F.lit("<your-"), prose(3)), lead, name),
        (0, F.lit("********"), lead, name), (0, F.concat(F.lit("get_"), prose(3), F.lit("(user")), lead, name), (0, F.lit("None"), lead, name),
        (1, _hex(18), lead, F.lit("password")), (1, _letters(14), prose(1), F.lit("password")),
        (1, _hex(40), lead, F.lit("token")), (1, _letters(36), prose(1), F.lit("token")),
        (1, _hex(32), lead, F.lit("api_key")), (1, _letters(40), lead, F.lit("secret")),
        (1, _letters(24), prose(1), F.lit("pwd")), (1, _hex(64), lead, F.lit("client_secret")),
        (1, F.concat(F.lit("AKIA"), F.upper(_letters(16))), prose(1), prose(2)),
        (1, F.concat(F.lit("ghp_"), _letters(36)), prose(1), prose(2)),
        (1, F.concat(F.lit("sk_live_"), _letters(24)), prose(1), prose(2)),
        (0, _hex(40), prose(1), F.lit("commit")), (0, _hex(64), prose(1), F.lit("sha256")),
        (0, _hex(32), F.lit("md5"), F.lit("checksum")), (0, uuid, prose(1), F.lit("id")), (0, uuid, prose(1), prose(2)),
        (0, _number(16), prose(1), prose(2)), (0, _number(12), F.lit("order"), F.lit("number")),
        (0, F.concat(F.lit("2024-05-17T10-30-"), _number(2)), prose(1), prose(2)),
        (0, F.concat(F.lit("/usr/lib/python3/site-packages/module"), _number(2)), prose(1), F.lit("file")),
        (0, F.concat(F.lit("images/photo-of-the-house-"), _number(3), F.lit(".jpg")), prose(1), F.lit("see")),
        (0, F.concat(F.lit("release-version-"), _number(2), F.lit("-beta")), prose(1), prose(2)),
        (0, F.concat(F.lit("example-token-"), _number(4)), lead, F.lit("token")),
        (0, F.concat(F.lit("changeme-password"), _number(2)), lead, F.lit("password")),
        (0, F.concat(prose(3), prose(4), prose(5), _number(1)), prose(1), prose(2)),
    ]
    kinds = F.array(*[F.struct(finding.alias("finding"), before_2.alias("before_2"), before.alias("before"),
                               F.lit(float(label)).alias("label")) for label, finding, before_2, before in templates])
    return spark.range(each).select(F.inline(kinds))
