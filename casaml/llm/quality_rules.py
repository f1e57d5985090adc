"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that it fails, so the order of the rules decides how much work is
done but not what is kept. Each rule's cost and the share of documents that it rejects are measured on a
sample; the rules then run in order of rejections per second of work.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, as in a character class.
_SPACE = r"\\x20\\x09-\\x0D"
_WORDS = f"regexp_extract_all(text, '[^{_SPACE}]+', 0)"
_LINES = f"filter(split(text, '\\n', -1), x -> x rlike '[^{_SPACE}]')"

#: What a document fails by, in SQL over text. Thresholds are shares of the number of words or characters.
RULES = {
    "few_words": f"size({_WORDS}) < 50",
    "symbols": f"length(regexp_replace(text, '[^#*$%&|<>]+', '')) > 0.1 * size({_WORDS})",
    "exclamations": f"length(regexp_replace(text, '[^!]+', '')) > 0.3 * size({_WORDS})",
    "capitals": "length(regexp_replace(text, '[^A-Z]+', '')) > 0.3 * length(text)",
    "word_length": f"length(text) > 25 * size({_WORDS})",
}
#: Documents on which the rules are measured.
SAMPLE_ROWS = 1_000


def _let(name: str, value: str, body: str) -> str:
    """SQL in which ``body`` uses a value by name, so that it is computed once a row wherever the optimizer moves it."""
    return f"transform(array({value}), {name} -> {body})[0]"


_WINDOWS = "transform(slice(w, 1, greatest(size(w) - 2, 0)), (x, i) -> xxhash64(x, w[i + 1], w[i + 2]))"
#: Places of the windows that equal a neighbour in the sorted list, in order of the text.
_PLACES = "sort_array(transform(filter(r, (x, i) -> x.h <=> get(r, i - 1).h or x.h <=> get(r, i + 1).h), x -> x.i))"
_REPEAT_WORDS = _let("h", _WINDOWS, "if(size(array_distinct(h)) = size(h), 0L, " + _let("r", "sort_array(transform(h, (x, i) -> struct(x as h, i as i)))", _let(
    "p", _PLACES, "aggregate(transform(p, (x, i) -> least(3, coalesce(get(p, i + 1), x + 3) - x)), 0L, (n, x) -> n + x)")) + ")")
_MEASURES = {
    "_by_word": _let("w", f"coalesce({_WORDS}, array())", f"struct(size(w) as n_words, length(array_join(w, '')) as word_chars, {_REPEAT_WORDS} as n_repeat_words)"),
    "_by_line": _let("l", f"coalesce({_LINES}, array())", "size(l) - size(array_distinct(l))"),
    "_symbols": "coalesce(length(regexp_replace(text, '[^#*$%&|<>]+', '')), 0)",
}
_NAMED = {"n_words": "_by_word.n_words", "word_chars": "_by_word.word_chars", "n_symbols": "_symbols", "n_dup_lines": "_by_line", "n_repeat_words": "_by_word.n_repeat_words"}


def measures(documents: DataFrame) -> DataFrame:
    """The documents with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    word_chars counts the characters in words, n_symbols those of #*$%&|<>, n_dup_lines the lines with a word that
    equal an earlier line, n_repeat_words the words in windows of three words that the text has twice or more.
    """
    columns = [c for c in documents.columns if c not in _NAMED]
    measured = documents.select(*columns, *[F.expr(sql).alias(name) for name, sql in _MEASURES.items()])
    return measured.select(*columns, *[F.expr(sql).cast("long").alias(name) for name, sql in _NAMED.items()])


def cascade_order(documents: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules' names, most rejections per second first, as measured on a sample of the documents."""
    sample = documents.select("text").limit(SAMPLE_ROWS).cache()
    try:
        n = sample.count()
        gain = {}
        for name, rule in {"": "false", **rules}.items():
            began = time.perf_counter()
            failed = sample.agg(F.count_if(F.expr(rule))).first()[0]
            gain[name] = (failed + 0.01) / max(n, 1), time.perf_counter() - began
        idle = gain.pop("")[1]
        return sorted(gain, key=lambda name: -gain[name][0] / max(gain[name][1] - idle, 1e-3))
    finally:
        sample.unpersist()


def rejected(order: list[str], rules: dict[str, str]) -> Column:
    """Whether a document fails a rule; those after the first that it fails aren't evaluated."""
    out = F.lit(False)
    for name in reversed(order):
        out = F.when(F.expr(rules[name]), True).otherwise(out)
    return out


#: Half of the words or more lie in windows that repeat; the costliest rule.
REPETITION = "100 * n_repeat_words > 50 * n_words"


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns.

    NULL and empty texts have too few words and go. Repeated rows share their verdict.
    """
    repeating = _let("w", _WORDS, f"100 * {_REPEAT_WORDS} > 50 * size(w)")
    rules = RULES | {"repetition": repeating}
    return documents.where("text is not null").where(~rejected(cascade_order(documents, rules), rules))


def quality_verdicts(spark, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document: base_failed by length or repetition, kept if no rule rejects it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rules = {name: rule for name, rule in RULES.items() if name != "few_words"}
    order = cascade_order(documents, rules)
    measured = measures(documents).withColumn("base_failed", F.expr(f"n_words < 50 or {REPETITION}"))
    kept = F.when(F.col("base_failed"), False).otherwise(~rejected(order, rules))
    return measured.withColumn("kept", kept).drop("text")
