"""Models learned from market data: mistyped prices, likely corrections and symbols that behave alike."""
