"""Field values that mean "missing" in an uploaded statement.

A field equal to one of these strings, before any trimming, is treated as null. The set is
the default missing-value list of the common Python CSV readers, plus the empty string.
"""

MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
