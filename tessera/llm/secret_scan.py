"""Finding secrets in texts, with a random forest that removes false positives.

Every long run of key-like characters is a candidate, and so is every value of
at least eight characters that is quoted or assigned to a name.  The forest judges it by
its length, how its characters follow each other, how much of it the corpus's
frequent words cover, whether it looks like a path or address, and the words
before and after it.  It is trained from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.documents import texts_of
from tessera.sources import write_table
from tessera.storage import work_dir

RUN_BYTES = 16
RUN = re.compile(rb"[A-Za-z0-9_+/=.@:~-]{%d,}" % RUN_BYTES)
# A name's last character, a sign of assignment, and the value: in quotes, after a quote left open, or bare but no address.
ASSIGNED = re.compile(
    rb"""[\w\x80-\xFF\])]["'` \t]*(?::=|=>|[=:])[ \t]*"""
    rb"""(?:"([^"\r\n]{8,})"|'([^'\r\n]{8,})'|`([^`\r\n]{8,})`|["'`]([^\s"'`]{8,})|(?!["'`]|//)(\S{8,}))"""
)
QUOTED = re.compile(rb"""(?<=")[^\s"]{8,}(?=")|(?<=')[^\s']{8,}(?=')|(?<=`)[^\s`]{8,}(?=`)""")
LETTERS = re.compile(rb"[A-Za-z]{3,}")
NAME = re.compile(rb"""([A-Za-z_]+)["' ]*[=:]?["' ]*$""")
NEXT_WORD = re.compile(rb"""^["'`.,;) ]*([A-Za-z_]+)""")
# Bytes on either side of a candidate in which its neighbouring words are looked for.
CONTEXT_BYTES = 200
DICTIONARY_WORDS = 50_000
NEIGHBOUR_SLOTS = 32
# The forest is fitted on at most this many labelled findings.
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 8


def frequent_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` most frequent words of the corpus, counted over all texts; ties in order of the words."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word")).where(F.length("word") > 2)
    top = words.groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(size)
    return sorted(row.word for row in top.collect())


def spans(text: bytes) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``.

    Candidates may overlap, so that a key inside a longer value is judged by
    itself too.  A run that only adds the name to an assigned value is left out.
    """
    values = {m.span(m.lastindex) for m in ASSIGNED.finditer(text)}
    starts = {end: start for start, end in values}
    runs = {m.span() for m in RUN.finditer(text)}
    named = {(start, end) for start, end in runs if 0 < starts.get(end, start) - start < RUN_BYTES}
    return sorted(values | {m.span() for m in QUOTED.finditer(text)} | (runs - named))


def _word_slots(word: re.Match | None) -> list[float]:
    slots = [0.0] * NEIGHBOUR_SLOTS
    if word:
        slots[xxhash.xxh64_intdigest(word[1].lower()) % NEIGHBOUR_SLOTS] = 1.0
    return slots


def features(candidate: bytes, before: bytes, after: bytes, dictionary: frozenset[bytes]) -> list[float]:
    """The numbers by which the forest judges one candidate between the texts ``before`` and ``after``."""
    code = np.frombuffer(candidate, np.uint8)
    upper, digit = (code >= 65) & (code <= 90), (code >= 48) & (code <= 57)
    lower = (code >= 97) & (code <= 122)
    kind = upper + 2 * digit + 3 * lower
    known = sum(len(w) for w in LETTERS.findall(candidate.lower()) if w in dictionary)
    name = NAME.search(candidate.split(b"=")[0] if b"=" in candidate[:-2] else before)
    return [
        float(len(code)),
        float(np.mean(kind[1:] != kind[:-1])),
        float(np.mean(np.abs(np.diff(code.astype(np.int16))))),
        *(float(x.mean()) for x in (upper, digit, lower)),
        len(set(candidate)) / len(candidate),
        known / len(candidate),
        *(float(candidate.count(c)) for c in (b"/", b".", b"@", b"=")),
        *_word_slots(name),
        *_word_slots(NEXT_WORD.search(after)),
    ]


def candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """``(doc_id, start, candidate, before, features)``: every candidate; ``start`` in bytes.

    ``before`` is the text in front of it.  NULL and empty texts have none.
    """
    known = frozenset(w.encode() for w in dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                for start, end in spans(text):
                    before, after = text[max(0, start - CONTEXT_BYTES) : start], text[end : end + CONTEXT_BYTES]
                    value = text[start:end]
                    judged = features(value, before, after, known)
                    rows.append((doc_id, start, value.decode(errors="ignore"), before.decode(errors="ignore"), judged))
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.float64())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "candidate", "before", "features"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id BIGINT, start BIGINT, candidate STRING, before STRING, features ARRAY<DOUBLE>"
    )


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, seed: int = 7) -> RandomForestClassificationModel | float:
    """A forest fitted on ``labelled (features, secret)``, ``secret`` being 0 or 1.

    Equal findings are fitted once, weighted by their number.  At most
    ``rows`` different ones are used, chosen by a hash of their features.  Where
    all labels agree there is nothing to fit and the label itself is
    returned; without labels it is 1, as nothing tells a false finding.
    """
    counted = labelled.where("secret IS NOT NULL").groupBy("features", F.col("secret").cast("double").alias("label"))
    bounded = counted.agg(F.count(F.lit(1)).cast("double").alias("weight")).orderBy(F.xxhash64("features"), "label").limit(rows)
    folder = work_dir(labelled.sparkSession, "secret-forest")
    data = write_table(bounded, f"{folder}/findings")
    labels = data.agg(F.min("label").alias("least"), F.max("label").alias("most")).first()
    if labels.least == labels.most:
        return 1.0 if labels.most is None else labels.most
    data = data.withColumn("features", array_to_vector("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, weightCol="weight")
    # A fitted model holds on to its session; a loaded one can be sent to the executors.
    forest.fit(data).write().save(f"{folder}/model")
    return RandomForestClassificationModel.load(f"{folder}/model")


def judge(found: DataFrame, model: RandomForestClassificationModel | float, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, start, length, candidate, probability, secret)`` of every candidate, by what ``train`` returned."""
    if isinstance(model, float):
        scored = found.withColumn("p", F.lit(model))
    else:
        vectors = found.select("doc_id", "start", "candidate", array_to_vector("features").alias("features"))
        scored = model.transform(vectors).withColumn("p", vector_to_array("probability")[1])
    return scored.select(
        "doc_id", "start", F.length("candidate").alias("length"), "candidate",
        F.col("p").alias("probability"), (F.col("p") >= threshold).alias("secret"),
    )


def scan(docs: DataFrame, secret: Column) -> DataFrame:
    """Every candidate of every text with the verdict of a forest trained on some of them.

    ``secret`` labels a candidate by its ``doc_id``, ``start``, ``candidate`` and ``before``: 1 for
    a secret, 0 for a false finding and NULL where it is not known.
    """
    found = candidates(docs, frequent_words(docs))
    found = write_table(found, work_dir(docs.sparkSession, "secret-candidates"))
    return judge(found, train(found.withColumn("secret", secret)))
