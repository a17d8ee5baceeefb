"""LETOR-format ranking files: 'label qid:Q 1:v1 ... 46:v46 #docid = D ...' lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 46

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# A data line before any '#': label, qid, then index:value pairs.
DATA_LINE = rf"^\s*[+-]?[0-9]+\s+qid:[0-9]+(\s+[0-9]+:{_NUM})*\s*$"
LETOR_DOCNO = r"#\s*docid\s*=\s*(\S+)"
PLAIN_DOCNO = r"#\s*(\S+)"


def _first_match(text: Column, pattern: str) -> Column:
    hit = F.regexp_extract(text, pattern, 1)
    return F.when(hit != "", hit)


def read_docnos(lines: DataFrame, letor: bool = False, text: str = "value") -> DataFrame:
    """Document numbers from the comment of each line; comment and unmatched lines drop out.

    Plain files end lines in '# docno'; LETOR files in '#docid = docno'.
    """
    pattern = LETOR_DOCNO if letor else PLAIN_DOCNO
    kept = lines.where(~F.col(text).startswith("#"))
    out = kept.withColumn("docno", _first_match(F.col(text), pattern))
    return out.where(F.col("docno").isNotNull()).drop(text)


def parse_letor(lines: DataFrame, text: str = "value", n_features: int = N_FEATURES) -> DataFrame:
    """Typed rows (qid, label, docno, features) of the data lines; other lines drop out,
    also those with numbers too large for their type.

    Features is an array of ``n_features`` doubles, position i - 1 holding
    index i (its first occurrence), missing indexes 0.  docno is the word after
    '#docid =' or NULL.  Each index is read with its own regular expression,
    which Spark compiles into the generated code, rather than with nested
    lambda lookups that run interpreted.
    """
    body = F.substring_index(F.col(text), "#", 1)
    indexes = F.regexp_extract_all(body, F.lit(r"(?:^|\s)([0-9]+):"), F.lit(1))
    in_range = F.forall(indexes, lambda k: F.coalesce(k.try_cast("int").between(1, n_features), F.lit(False)))
    data = lines.where(~F.col(text).startswith("#") & body.rlike(DATA_LINE) & in_range)
    tokens = F.split(F.trim(F.regexp_replace(body, r"\s+", " ")), " ")
    features = F.array(*[
        F.coalesce(F.regexp_extract(body, rf"(?:^|\s){i}:(\S+)", 1).try_cast("double"), F.lit(0.0))
        for i in range(1, n_features + 1)])
    label, qid = tokens.getItem(0).try_cast("int"), F.substring(tokens.getItem(1), 5, 1 << 20).try_cast("long")
    return data.where(label.isNotNull() & qid.isNotNull()).select(
        *[c for c in lines.columns if c != text],
        label.alias("label"),
        qid.alias("qid"),
        features.alias("features"),
        _first_match(F.col(text), r"#docid\s*=\s*(\S+)").alias("docno"),
    )
