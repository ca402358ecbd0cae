"""Quality rules for documents, and verdicts on the hosts that publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from staylytics.llm.storage import materialise

_SPACE = r"' \t\n\u000B\u000C\r'"
_SYMBOLS = "'#*$%&|<>'"


def rule_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every text of ``docs`` (doc_id, text and the ``host`` column) against the rules.

    Returns ``doc_id``, ``host``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier one), ``n_repeat_words`` (words inside three-word windows found
    twice or more), ``base_failed`` (fewer than 50 words, or over half of them
    repeated) and ``failed`` (also for more symbols than words, or over half
    of the lines duplicated).  Null and empty texts have no words and fail.
    """
    text = docs.selectExpr("doc_id", f"`{host}` AS host", "coalesce(text, '') AS text")
    parts = text.selectExpr(
        "doc_id", "host",
        f"cast(length(translate(text, {_SPACE}, '')) AS long) AS word_chars",
        f"cast(length(text) - length(translate(text, {_SYMBOLS}, '')) AS long) AS n_symbols",
        fr"filter(split(text, r'\n'), line -> translate(line, {_SPACE}, '') <> '') AS lines",
        r"filter(split(text, r'[\x20\x09-\x0D]+'), word -> word <> '') AS words")
    # Equal windows stand side by side once sorted by their hash.
    windows = parts.selectExpr(
        "doc_id", "host", "word_chars", "n_symbols", "cast(size(words) AS long) AS n_words", "size(lines) AS n_lines",
        "cast(size(lines) - size(array_distinct(lines)) AS long) AS n_dup_lines",
        "if(size(words) < 3, array(), sort_array(transform(sequence(0, greatest(size(words) - 3, 0)), "
        "i -> struct(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) AS h, i AS i)))) AS windows")
    repeated = windows.withColumn("repeated", F.expr(
        "sort_array(transform(filter(windows, (w, k) -> coalesce(get(windows, k - 1).h = w.h, false) "
        "OR coalesce(get(windows, k + 1).h = w.h, false)), w -> w.i))")).drop("windows")
    counted = repeated.withColumn("n_repeat_words", F.expr(
        "aggregate(repeated, named_struct('last', -3, 'n', 0L), "
        "(s, i) -> named_struct('last', i, 'n', s.n + least(3, i - s.last)), s -> s.n)"))
    return (counted.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
            .withColumn("failed", F.expr("base_failed OR n_symbols > n_words OR 2 * n_dup_lines > n_lines"))
            .select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed"))


def host_verdicts(measures: DataFrame, most: float = 0.5) -> DataFrame:
    """Judge each host by the share of its documents that fail: (host, fail_rate, host_kept).

    A small host's rate is drawn towards the mean of all hosts: a beta prior is
    fitted to the spread of the rates by their first two moments, less the
    spread that chance alone gives.  Documents without a host share one.
    """
    hosts = measures.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("double")).alias("bad"))
    spread = hosts.selectExpr("n", "bad / n AS rate").agg(
        F.avg("rate").alias("mean"), F.var_pop("rate").alias("var"), F.avg(1 / F.col("n")).alias("noise")).first()
    mean = min(max(spread["mean"] or 0.0, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    own = max((spread["var"] or 0.0) - chance * (spread["noise"] or 0.0), 1e-9)
    strength = min(max(chance / own - 1, 2.0), 1000.0)
    rate = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", rate.alias("fail_rate"), (rate <= most).alias("host_kept"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures of every document with its host's ``fail_rate`` and ``kept``: no rule failed and a host worth keeping."""
    measures = materialise(rule_measures(docs, host), "measures")
    verdicts = materialise(host_verdicts(measures), "hosts").withColumnRenamed("host", "judged")
    return (measures.join(verdicts, F.col("host").eqNullSafe(F.col("judged")), "left").drop("judged")
            .withColumn("kept", F.expr("NOT failed AND host_kept")).drop("host_kept"))
