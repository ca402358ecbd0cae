"""Mix documents to target domain weights by soft membership.

A naive-Bayes classifier, learned from a table of labelled documents, gives
every document a probability for each domain.  Nonnegative rates per document
are then fitted so that the expected tokens of each domain match the target:
least squares by projected gradient.  The gradient of a turn is one number per
domain, so the rates are never stored between turns: each pass over the
documents replays them from the list of past gradients.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from staylytics.llm import blocks
from staylytics.llm.storage import materialise, unused_name

FEATURES = 1 << 14
#: Words of evidence that a long text counts for; keeps memberships soft.
EVIDENCE_WORDS = 8.0
#: Turns without a notable step towards the targets after which these count as out of reach.
_IDLE_TURNS = 10
_LOG = logging.getLogger(__name__)


def _hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's words as two-byte hashes, a third of the text's size or less."""
    for batch in batches:
        for row, data, offsets in blocks.text_blocks(batch.column("text")):
            hashes, _, first = blocks.words(data, offsets)
            words = (hashes % np.uint64(FEATURES)).astype(np.int16)
            column = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(words)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(column)), column], ["doc_id", "words"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed word counts per domain of one task's documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for domain in batch.column("domain").unique():
            words = batch.column("words").filter(pc.equal(batch.column("domain"), domain))
            total = counts.setdefault(domain.as_py(), np.zeros(FEATURES, np.int64))
            total += np.bincount(np.frombuffer(b"".join(words.to_pylist()), np.int16), minlength=FEATURES)
    for domain, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([domain] * len(at)), pa.array(at, pa.int32()), pa.array(total[at])], ["domain", "feature", "n"])


def fit_domains(docs: DataFrame, labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn word probabilities of each domain from ``labelled`` (doc_id, domain).

    Returns the domains in order and a matrix of log probabilities, domains by
    hashed words.  All labelled documents count; what reaches the Spark driver
    is one row of fixed size per domain.  Hashed words, not texts, are shuffled
    to their domains.
    """
    known = labelled.where("domain IS NOT NULL").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    words = docs.select("doc_id", "text").mapInArrow(_hashed_words, f"doc_id {dict(docs.dtypes)['doc_id']}, words binary")
    counts = (words.join(known, "doc_id").select("domain", "words")
              .mapInArrow(_word_counts, "domain string, feature int, n long").groupBy("domain", "feature").agg(F.sum("n").alias("n"))).toPandas()
    domains = sorted(counts.domain.unique())
    matrix = np.full((len(domains), FEATURES), 0.5)
    matrix[[domains.index(d) for d in counts.domain], counts.feature] += counts.n
    return domains, np.log(matrix / matrix.sum(axis=1, keepdims=True))


def memberships(docs: DataFrame, log_rates: np.ndarray) -> DataFrame:
    """Words and domain probabilities per document: (doc_id, tokens, p)."""
    shared = docs.sparkSession.sparkContext.broadcast(log_rates)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rates = shared.value
        for batch in batches:
            for row, data, offsets in blocks.text_blocks(batch.column("text")):
                hashes, _, first = blocks.words(data, offsets)
                features = (hashes % np.uint64(FEATURES)).astype(np.int64)
                n = np.diff(first)
                sums = np.stack([np.diff(np.concatenate([[0.0], np.cumsum(r[features])])[first]) for r in rates], 1)
                sums *= (np.minimum(n, EVIDENCE_WORDS) / np.maximum(n, 1))[:, None]
                p = np.exp(sums - sums.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(n)), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * len(rates), pa.int32()), pa.array(p.ravel()))],
                    ["doc_id", "tokens", "p"])

    return docs.select("doc_id", "text").mapInArrow(classify, f"doc_id {dict(docs.dtypes)['doc_id']}, tokens long, p array<double>")


def _rates(p: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rates after the given gradient steps, starting from one copy of every document."""
    rate = np.ones(len(p))
    for step in steps:
        rate = np.maximum(0.0, rate - p @ step)
    return rate


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None,
                   tolerance: float = 1e-4) -> DataFrame:
    """Give every document the rate at which it should be repeated or thinned.

    ``labelled`` names the domain of some documents (doc_id, domain);
    ``targets`` the wanted share of tokens of each domain (equal shares if
    absent; domains without labelled documents can't be met and are left out).
    The fit goes on until at most the share ``tolerance`` of all tokens is in
    the wrong domain, or until it gets no closer; what is left is then logged.
    The total number of tokens is kept.  Returns ``doc_id``, ``tokens``,
    ``domain`` (likeliest), ``membership`` (its probability), ``rate`` and
    ``copies``: the whole number of copies to take, whose mean over documents
    is the rate.  Null and empty texts have no tokens; their rate follows from
    even membership.  Without labelled documents every rate is 1.
    """
    domains, log_rates = fit_domains(docs, labelled)
    kind = dict(docs.dtypes)["doc_id"]
    if not domains:
        domains, log_rates = [""], np.zeros((1, FEATURES))
    table = materialise(memberships(docs, log_rates), "memberships")
    width = len(domains)
    share = np.array([(targets or {}).get(d, 0.0) if targets else 1.0 for d in domains])
    share = share / share.sum() if share.sum() > 0 else np.full(width, 1.0 / width)

    def expected(steps: np.ndarray) -> np.ndarray:
        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width)
            for batch in batches:
                p = _matrix(batch.column("p"), width)
                total += (_rates(p, steps) * batch.column("tokens").to_numpy(zero_copy_only=False)) @ p
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(total)], ["k", "total"])
        rows = table.select("tokens", "p").mapInArrow(totals, "k int, total double").groupBy("k").agg(F.sum("total").alias("total")).collect()
        found = np.zeros(width)
        for row in rows:
            found[row.k] = row.total
        return found

    steps = np.zeros((0, width))
    start = expected(steps)
    goal = share * start.sum()
    scale = np.maximum(start, 1e-9 * max(1.0, start.sum()))
    now, least, idle = start, np.inf, 0
    while (left := np.abs(now - goal).sum() / max(1.0, goal.sum())) > tolerance:
        # Targets that no rates can meet leave a miss that stops shrinking.
        idle = idle + 1 if left > 0.99 * least else 0
        least = min(least, left)
        if idle == _IDLE_TURNS:
            _LOG.warning("mixing stops %.2f %% of all tokens away from its targets", 100 * left)
            break
        miss = now - goal
        # Each domain's miss is measured against its own size; steps of length 1 then never overshoot.
        steps = np.vstack([steps, miss / scale])
        now = expected(steps)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _matrix(batch.column("p"), width)
            best = p.argmax(axis=1) if len(p) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tokens"), pa.array([domains[i] for i in best], pa.string()),
                 pa.array(p[np.arange(len(p)), best]), pa.array(_rates(p, steps))], ["doc_id", "tokens", "domain", "membership", "rate"])

    result = table.mapInArrow(rated, f"doc_id {kind}, tokens long, domain string, membership double, rate double")
    part = "pmod(xxhash64(doc_id), 1048576) / 1048576.0D"
    return result.withColumn("copies", F.expr(f"cast(floor(rate) + if({part} < rate - floor(rate), 1, 0) AS long)"))


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents themselves, each as often as ``copies`` in ``mixed`` (a result of ``mix_to_targets``) says.

    Documents with no copies are dropped.  All columns of ``docs`` are kept and
    those of ``mixed`` added, replacing any of the same name; ``copy`` counts the
    copies of a document from 1.  Rows that share a doc_id get the same number
    of copies, the largest of theirs.
    """
    added = [c for c in mixed.columns if c != "doc_id"]
    docs = docs.drop(*added, "copy")
    mixed_doc, mix = unused_name(docs, "mixed_doc"), unused_name(docs, "mix")
    rates = (mixed.groupBy(F.col("doc_id").alias(mixed_doc)).agg(F.max(F.struct("copies", *[c for c in added if c != "copies"])).alias(mix))
             .where(F.col(f"{mix}.copies") > 0))
    # Rates are small and have one row per document: hashing them saves sorting the texts, which would go to disk again.
    joined = docs.join(rates.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col(mixed_doc)))
    return joined.select(*docs.columns, *[F.col(f"{mix}.{c}").alias(c) for c in added],
                         F.explode(F.expr(f"sequence(1L, {mix}.copies)")).alias("copy"))
