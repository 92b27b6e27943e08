"""Detect benchmark contamination in training documents with spaced seeds, using only DataFrame operations.

A seed is the hash of the words selected by a mask, where 0 marks an ignored position. The benchmark and documents are
joined on seed. Each hit aligns an item with a document and is verified by comparing the surrounding words.
Masks are validated to be lossless: for any placement of substitutions in an overlap, some seed avoids all of them.

When the benchmark seeds are broadcast, the corpus is scanned once and only the context around each hit is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm.groups import document_key, select_id_and_text

# Broadcast threshold, in seeds of about 60 bytes each. Above it, both sides of the join are shuffled.
MAX_BROADCAST_SEEDS = 2_000_000


def _tokenize(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Finds item-document overlaps of `overlap_words` aligned words with at most `substitutions` mismatches.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace. Items shorter
    than `overlap_words` must match exactly and in full. Items shorter than every mask, including null and empty ones,
    are ignored because their matches are indistinguishable from chance.

    Texts are never truncated, and null or empty documents are clean. Item and document ids may be null or duplicated:
    each row is evaluated on its own text. Other columns are ignored. An empty corpus gives an empty result, and with
    an empty benchmark all documents are clean.
    """

    overlap_words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    broadcast_seeds: int = MAX_BROADCAST_SEEDS

    def __post_init__(self):
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.overlap_words - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.overlap_words), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks would miss an overlap with substitutions at {mismatches}"
                )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per alignment where a `benchmark` item (`item_id`, `text`) overlaps a document.

        Columns are the `document` key, `doc_id`, `item_id`, and the `start` (0-based word offset in the document) and
        `n_words` of the longest run. Ties go to the earliest run. Duplicate input rows count once.
        """
        docs = select_id_and_text(docs).select(document_key().alias("document"), "text")
        items = benchmark.select("item_id", "text").distinct()
        items = items.select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            _tokenize("text").alias("words"),
        )
        return self._long_runs(
            self._alignments(self._surroundings(self._hits(docs, items)), items)
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, the sorted overlapping `item_ids` and `longest_overlap` for each row."""
        matches = self.overlaps(docs, benchmark).groupBy("document")
        matches = matches.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("n_words").alias("longest"),
        )
        return (
            select_id_and_text(docs)
            .select("doc_id", document_key().alias("document"))
            .join(matches, "document", "left")
            .select(
                "doc_id",
                F.isnotnull("longest").alias("contaminated"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
            )
        )

    def _seeds(self, texts: DataFrame, key_col: str) -> DataFrame:
        """Return `key_col`, `words`, `position` and `seed` for each mask at each position where it fits."""
        last_start = F.size("words") - min(map(len, self.masks))
        texts = texts.select(
            key_col,
            "words",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))).alias(
                "position"
            ),
        )
        position = F.col("position")
        seeds = [
            F.when(
                position + len(mask) <= F.size("words"),
                F.xxhash64(
                    F.lit(mask_index),
                    *(
                        F.get("words", position + offset)
                        for offset in _mask_positions(mask)
                    ),
                ),
            )
            for mask_index, mask in enumerate(self.masks)
        ]
        return texts.select(
            key_col, "words", "position", F.explode(F.array(*seeds)).alias("seed")
        )

    def _hits(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per seed match: `document`, its `words`, `item`, `position` and `item_position`."""
        item_seeds = self._seeds(items, "item").selectExpr(
            "seed", "item", "position AS item_position"
        )
        doc_seeds = self._seeds(
            docs.select("document", _tokenize("text").alias("words")), "document"
        )
        if item_seeds.count() <= self.broadcast_seeds:
            return doc_seeds.join(F.broadcast(item_seeds), "seed")
        # Drop the words before the shuffle. Group hits by document so each text is re-tokenized only once.
        hits = (
            doc_seeds.drop("words")
            .join(item_seeds.hint("merge"), "seed")
            .groupBy("document")
        )
        hits = hits.agg(
            F.collect_set(F.struct("item", "position", "item_position")).alias("hits")
        )
        tokenized = docs.join(hits, "document").select(
            "document", "hits", _tokenize("text").alias("words")
        )
        return tokenized.select("document", "words", F.inline("hits"))

    def _surroundings(self, hits: DataFrame) -> DataFrame:
        """Extract the context (`found`, from `start`) covering every overlap through a hit. Nearby hits share a row."""
        radius = self.overlap_words
        shift = F.col("position") - F.col("item_position")
        start = F.greatest(
            F.col("position") - F.col("position") % radius - radius, shift, F.lit(0)
        )
        context_words = F.slice("words", start + 1, 3 * radius)
        contexts = hits.select(
            "document",
            "item",
            shift.alias("shift"),
            start.alias("start"),
            context_words.alias("found"),
        )
        return contexts.distinct()

    def _alignments(self, contexts: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per alignment, with the verified match positions between `start` and `end` in `equal`."""
        match_flags_sql = "array_compact(zip_with(found, slice(words, start - shift + 1, size(found)), (a, b) -> a = b))"
        compared = contexts.join(items, "item").withColumns(
            {"same": F.expr(match_flags_sql), "item_words": F.size("words")}
        )
        match_positions = F.expr(
            "array_compact(transform(same, (is_same, at) -> if(is_same, start + at, NULL)))"
        )
        return compared.groupBy(
            "document", "item", "item_id", "item_words", "shift"
        ).agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.size("same")).alias("end"),
            F.flatten(F.collect_list(match_positions)).alias("equal"),
        )

    def _long_runs(self, alignments: DataFrame) -> DataFrame:
        """Return the longest run of each alignment, if it is long enough to count as an overlap.

        A maximal run lies between a mismatch and the next one that exceeds the substitution limit; both ends of the
        alignment count as mismatches. Words far from every hit cannot be part of an overlap, so they can be treated
        as mismatches without being compared.
        """
        boundaries = F.expr(
            "concat(array(start - 1), array_except(sequence(start, end), equal))"
        )
        max_mismatches = F.when(
            F.col("item_words") >= self.overlap_words, self.substitutions
        ).otherwise(0)
        with_boundaries = alignments.withColumns(
            {"fences": boundaries, "allowed": max_mismatches}
        )
        length_sql = "coalesce(get(fences, at + allowed + 1), end) - fence - 1"
        runs = F.expr(
            f"transform(fences, (fence, at) -> struct({length_sql} AS n_words, -fence AS earliness))"
        )
        # The explode stops Spark from re-evaluating the expressions above in the filter.
        longest_runs = with_boundaries.withColumn(
            "run", F.explode(F.array(F.array_max(runs)))
        )
        return longest_runs.filter(
            F.col("run.n_words") >= F.least("item_words", F.lit(self.overlap_words))
        ).selectExpr(
            "document",
            "document.doc_id",
            "item_id",
            "1 - run.earliness AS start",
            "run.n_words",
        )
