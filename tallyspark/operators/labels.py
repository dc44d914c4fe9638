"""One spelling for labels that differ only in case, white space or Unicode form."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyspark.operators.uploads import may_be_among

KINDS = ("category", "merchant")

#: Runs of Unicode white space.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def label_key(label: str) -> str:
    """What all spellings of a label have in common; accents and punctuation are kept."""
    return SPACES.sub(" ", unicodedata.normalize("NFC", label).lower())


@F.pandas_udf(StringType())
def _label_keys(labels: pd.Series) -> pd.Series:
    return labels.map(label_key, na_action="ignore")


def unified_labels(tx: DataFrame) -> DataFrame:
    """Every spelling of a category or merchant in ``tx``, with the one that stands for its label.

    Returns ``kind, label, unified, transaction_count``. ``unified`` is the spelling with the most transactions, ties
    going to the smallest by code points. Labels are counted first, so each spelling is
    normalised once, however often it occurs.
    """
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("label")) for k in KINDS))).alias("of")
    counted = tx.select(kinds).groupBy("of.kind", "of.label").agg(F.count(F.lit(1)).alias("transaction_count"))
    keyed = counted.withColumn("key", _label_keys("label"))
    votes = keyed.groupBy("kind", "key").agg(F.min(F.struct(-F.col("transaction_count"), "label"))["label"].alias("unified"))
    return keyed.join(votes, ["kind", "key"]).select("kind", "label", "unified", "transaction_count")


def with_unified_labels(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """``tx`` with each category and merchant in its unified spelling; all else stays.

    Only spellings that change are joined, so frequent labels cannot pile up in one task for nothing.
    """
    out = tx
    for kind in KINDS:
        changed = labels.where((F.col("kind") == kind) & (F.col("label") != F.col("unified")))
        changed = changed.select(F.col("label").alias(kind), F.col("unified").alias(f"_{kind}"))
        out = out.join(changed, kind, "left").withColumn(kind, F.coalesce(f"_{kind}", kind)).drop(f"_{kind}")
    return out.select(*tx.columns)


def lacks_category() -> Column:
    """Whether a transaction has no category: an empty one, or the default for missing ones in any case."""
    return F.lower("category").isin("", "uncategorized")


def found_categories(tx: DataFrame) -> DataFrame:
    """The transactions of ``tx`` that lack a category, with the one that their merchant usually has.

    Returns their columns with ``found_category`` and ``source``. The merchant's most frequent category within the account
    comes first (``account``), then that over all accounts (``all``); ties go to the smallest by code points. Merchants
    that are unnamed or never have a category give null (``none``). Evidence is counted before it is joined,
    so a merchant with very many transactions is one row on that side. Within accounts, only
    merchants that a transaction asks for are counted.
    """
    lacking, own = tx.where(lacks_category()), ("account_id", "merchant")
    evidence = tx.where(~lacks_category() & ~F.lower("merchant").isin("", "unknown"))

    def counted(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by, "category").agg(F.count(F.lit(1)).alias("n"))

    def usual(counts: DataFrame, by: list[str], name: str) -> DataFrame:
        return counts.groupBy(*by).agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias(name))

    asked = may_be_among(evidence, lacking, "_asked", key=own).where("_asked")
    found = (
        lacking.join(usual(counted(asked, *own), [*own], "_own"), [*own], "left")
        .join(usual(counted(evidence, "merchant"), ["merchant"], "_all"), "merchant", "left")
    )
    source = F.when(F.col("_own").isNotNull(), "account").when(F.col("_all").isNotNull(), "all").otherwise("none")
    return found.select(*tx.columns, F.coalesce("_own", "_all").alias("found_category"), source.alias("source"))


def with_found_categories(tx: DataFrame, found: DataFrame) -> DataFrame:
    """``tx`` with the categories in ``found`` (from ``found_categories``) in place of the missing ones."""
    filled = found.withColumn("category", F.coalesce("found_category", "category")).select(*tx.columns)
    return tx.where(~lacks_category()).unionByName(filled)
