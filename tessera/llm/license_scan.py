"""Finding licences in texts through a positional index of rare licence words.

All words of the licence notices are indexed with their positions.  For every
notice whose key phrases a text holds, the text's rarest words of that notice
are looked up: words that agree on where the notice would start support each
other.  A notice is found if most of them do and its key phrases stand in
place too.  Since the words looked up are those the text holds, a notice with
some words changed is still found.  Plain phrases that name a licence are
labelled as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import plain_words
from tessera.llm.license_notices import NOTICES
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

# Phrase -> label, wherever the words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

LOOKUPS = 12  # words looked up per text and notice
MIN_SHARE = 0.7  # of a notice's words that a text holds, and of those looked up that stand in place
SLACK = 8  # words by which inserted or missing words may shift a part of a notice


def _padded(words: Column | str) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _n_words(text: Column) -> Column:
    """Words in text with one space before each, or after each."""
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def split_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, words, line)``: each text's words, and the same joined by single spaces.

    Exploding an array of one element makes Spark split a text once, however
    many later expressions use its words.
    """
    once = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.explode(F.array(plain_words(F.col("text")))).alias("words"))
    return once.select("doc_id", "words", F.explode(F.array(_padded("words"))).alias("line"))


def phrase_places(texts: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``n_words``, how often and where the phrases stand in ``split_texts``, and the columns ``more``."""
    n_words = F.size("words").cast("bigint")
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        has = F.col("line").contains(f" {phrase} ")
        before = F.substring_index("line", f" {phrase} ", 1)
        after = F.substring_index("line", f" {phrase} ", -1)
        counts.append(F.when(has, F.regexp_count("line", F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(has, _n_words(before)))
        lasts.append(F.when(has, n_words - _n_words(after) - len(phrase.split())))
        labels.append(F.when(has, F.lit(label)))
    return texts.select(
        "doc_id", n_words.alias("n_words"), sum(counts[1:], counts[0]).cast("bigint").alias("n_base"),
        F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"), *more,
    )


def standard_notices(spark: SparkSession) -> DataFrame:
    """``(label, notice, phrases)``: the usual notices of common licences."""
    return spark.createDataFrame(NOTICES, "label STRING, notice STRING, phrases ARRAY<STRING>")


def notice_matches(texts: DataFrame, notices: list, n_docs: dict[str, int]) -> DataFrame:
    """``(doc_id, found, score)``: the labels of the notices in ``split_texts``, and the best share of words in place.

    ``notices`` are rows of ``(label, words, phrases)``, the phrases as words;
    ``n_docs`` says how many documents hold a word.
    """
    postings, known = [], []
    for number, notice in enumerate(notices):
        rarest = sorted(set(notice.words), key=lambda w: (n_docs.get(w, 0), w))
        keys = {w for phrase in notice.phrases for w in phrase}
        postings += [(number, notice.label, len(keys), word, at, word in keys) for at, word in enumerate(notice.words)]
        known.append(F.struct(
            F.lit(number).alias("notice"), F.split(F.lit(" ".join(rarest)), " ").alias("words"),
            F.array(*[F.lit(f" {' '.join(phrase)} ") for phrase in notice.phrases]).cast("array<string>").alias("phrases"),
            F.lit(MIN_SHARE * len(rarest)).alias("least"),
        ))
    index = texts.sparkSession.createDataFrame(
        postings, "notice INT, label STRING, n_keys INT, word STRING, at INT, is_key BOOLEAN"
    )
    named = F.filter(F.array(*known), lambda n: F.forall(n.phrases, lambda p: F.contains(F.col("line"), p)))
    candidates = texts.select("doc_id", "words", F.explode(F.array(named)).alias("named")).where(F.size("named") > 0)
    held = F.transform("named", lambda n: F.struct(n.notice.alias("notice"), F.array_intersect(n.words, F.col("words")).alias("held"), n.least.alias("least")))
    enough = F.filter(held, lambda n: F.size(n.held) >= n.least)
    lookups = F.map_from_entries(F.transform(enough, lambda n: F.struct(n.notice, F.slice(n.held, 1, LOOKUPS))))
    chosen = candidates.select("doc_id", "words", F.explode(F.array(lookups)).alias("lookups")).where(F.size("lookups") > 0)

    places = chosen.select("doc_id", "lookups", F.posexplode("words").alias("place", "word"))
    wanted = F.element_at("lookups", F.col("notice"))
    hits = places.join(F.broadcast(index), "word").select(
        "doc_id", "notice", "label", "n_keys", "word", "is_key", F.size(wanted).alias("of"),
        F.array_contains(wanted, F.col("word")).alias("is_rare"), (F.col("place") - F.col("at")).alias("start"),
    ).where(F.col("is_rare") | (F.col("is_key") & F.col("of").isNotNull() & (F.col("of") > 0)))
    # Overlapping ranges: starts at most SLACK apart share at least one of them.
    width = 2 * SLACK
    ranges = F.array(F.floor(F.col("start") / width) * 2, F.floor((F.col("start") + SLACK) / width) * 2 + 1)
    in_place = hits.withColumn("range", F.explode(ranges)).groupBy("doc_id", "notice", "label", "n_keys", "of", "range").agg(
        (F.size(F.collect_set(F.when(F.col("is_rare"), F.col("word")))) / F.col("of")).alias("share"),
        F.size(F.collect_set(F.when(F.col("is_key"), F.col("word")))).alias("keys"),
    )
    good = in_place.where((F.col("share") >= MIN_SHARE) & (F.col("keys") == F.col("n_keys")))
    return good.groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("share").alias("score"))


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Every document with the licences it names.

    ``notices`` is a table ``(label, notice, phrases)`` of licence wordings
    with their key phrases, by default ``standard_notices``; it is held in
    memory and sent to all tasks, so it should stay below some thousand rows.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of licence phrases),
    ``first_word`` and ``last_word`` (least and greatest start, NULL for
    none), ``base_labels``, ``labels`` (notices included; both sorted and
    comma-joined, empty for none) and ``score``: the best share of a
    notice's rare words in place, 0.5 for a phrase alone, 0 for nothing.
    NULL texts have no words.
    """
    spark = docs.sparkSession
    wordings = (standard_notices(spark) if notices is None else notices).select(
        "label", plain_words(F.col("notice")).alias("words"), F.transform("phrases", plain_words).alias("phrases")
    ).where(F.size("words") > 0).collect()
    vocabulary = F.split(F.lit(" ".join(sorted({w for n in wordings for w in n.words}))), " ")

    texts = split_texts(docs)
    licence_words = F.array_intersect(vocabulary, F.col("words")).alias("licence_words")
    base = write_table(phrase_places(texts, licence_words), work_dir(spark, "licence-phrases"))
    held = base.select(F.explode("licence_words").alias("word")).groupBy("word").count()
    matches = notice_matches(texts, wordings, {r["word"]: r["count"] for r in held.collect()})

    found = F.coalesce("found", F.array().cast("array<string>"))
    phrase_only = F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)
    return base.join(matches.withColumnRenamed("doc_id", "match_id"), F.col("doc_id") == F.col("match_id"), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", found)), ",").alias("labels"),
        F.greatest(F.coalesce("score", F.lit(0.0)), phrase_only).alias("score"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences named in every document."""
    return scan_licenses(read_table(spark, tables, "documents"))
