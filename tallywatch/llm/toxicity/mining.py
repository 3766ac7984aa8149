"""Mine a lexicon from labeled texts to cover languages and slang that the generic lexicons miss."""

from collections import Counter
from collections.abc import Callable, Iterator
from heapq import nsmallest
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.tasks import apply_batch_udf, prepare_workers, slice_batches
from tallywatch.llm.toxicity.voters import MinedTerms, tokenize_words

STEM_LENGTHS = range(3, 8)
MAX_WORD_LENGTH = 40

# A term's evidence is the number of distinct words it matches in each toxic text, capped per text
# and then summed.
MIN_EVIDENCE = 5
EVIDENCE_PER_TEXT = 3
MIN_PRECISION = 0.9

# A learned term needs MIN_EVIDENCE and must rank in the top FIRST_CHOICES candidates of at least
# MIN_TEXTS texts. A suspect term only needs to rank in the top CHOICES of that many texts.
FIRST_CHOICES = 4
CHOICES = 8
MIN_TEXTS = 2

# A task flushes its partial counts once it has buffered this many terms.
_MAX_BUFFERED_TERMS = 200_000


def mine_terms(labeled_texts: DataFrame, max_terms: int) -> MinedTerms:
    """Return up to ``max_terms`` words and stems that indicate a ``text`` is ``toxic``.

    Candidates are terms that occur almost exclusively in toxic texts. That includes every rare word
    in a heavily duplicated toxic text, so each toxic text contributes only its top candidates.
    """
    spark = labeled_texts.sparkSession
    prepare_workers(spark)
    partial_counts = labeled_texts.select("text", "toxic").mapInArrow(
        _count_terms, "term string, n_texts bigint, n_toxic bigint, evidence bigint"
    )
    candidates = (
        partial_counts.groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in ("n_texts", "n_toxic", "evidence")])
        .where(F.col("n_toxic") >= MIN_TEXTS)
        .where(F.col("n_toxic") >= MIN_PRECISION * F.col("n_texts"))
        .orderBy(F.expr("evidence / (n_texts - n_toxic + 1)").desc(), F.desc("term"))
        .limit(max_terms)
    )
    ranked = candidates.collect()
    broadcast_ranks = spark.sparkContext.broadcast(
        {row.term: rank for rank, row in enumerate(ranked)}
    )

    def make_ranker() -> Callable[[list], list]:
        ranks = broadcast_ranks.value

        def get_top_ranks(text: str) -> list[int]:
            matches = (
                ranks.keys() & _candidate_terms(word)
                for word in set(tokenize_words(text))
            )
            return nsmallest(
                CHOICES, {min(map(ranks.get, terms)) for terms in matches if terms}
            )

        return lambda texts: list(map(get_top_ranks, texts))

    selected_terms = (
        labeled_texts.where("toxic")
        .select(
            F.posexplode(
                apply_batch_udf(F.col("text"), "array<int>", make_ranker)
            ).alias("place", "rank")
        )
        .groupBy("rank")
        .agg(F.count("*").alias("n_texts"), F.count_if(F.col("place") < FIRST_CHOICES))
        .where(F.col("n_texts") >= MIN_TEXTS)
    )
    is_learned = {
        ranked[rank].term: n_top_ranked >= MIN_TEXTS
        and ranked[rank].evidence >= MIN_EVIDENCE
        for rank, _, n_top_ranked in selected_terms.collect()
    }
    learned = frozenset(filter(is_learned.get, is_learned))
    return MinedTerms(learned, frozenset(is_learned) - learned)


def _candidate_terms(word: str) -> list[str]:
    stems = [" " + word[:length] for length in STEM_LENGTHS if length <= len(word)]
    return [*stems, f" {word} "] if len(word) <= MAX_WORD_LENGTH else stems


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_texts = Counter()
    n_toxic = Counter()
    evidence = Counter()

    def flush_counts() -> pa.RecordBatch:
        counts = {"n_texts": n_texts, "n_toxic": n_toxic, "evidence": evidence}
        columns = {
            name: [counter.get(term, 0) for term in n_texts]
            for name, counter in counts.items()
        }
        batch = pa.record_batch({"term": list(n_texts), **columns})
        for counter in counts.values():
            counter.clear()
        return batch

    for batch_slice in slice_batches(batches):
        for text, toxic in zip(*batch_slice.to_pydict().values()):
            terms = Counter(
                chain.from_iterable(map(_candidate_terms, set(tokenize_words(text))))
            )
            n_texts.update(terms.keys())
            if toxic:
                n_toxic.update(terms.keys())
                evidence.update(
                    {term: min(n, EVIDENCE_PER_TEXT) for term, n in terms.items()}
                )
        if len(n_texts) >= _MAX_BUFFERED_TERMS:
            yield flush_counts()
    if n_texts:
        yield flush_counts()
