"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each character of a word from the three
before it. Probabilities and back-off weights lie in sorted arrays of n-gram
hashes, one column per language. A text gets the language with the lowest
cross-entropy per character, and is marked as rejected when even that is
higher than nearly all texts of the language reach.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendflow.llm.text import row_hashes

ORDER = 4
UNKNOWN = "und"

# Texts whose words are scored together in a task.
TEXTS_AT_ONCE = 1000
REMEMBERED_WORDS = 200_000


def characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that end in each character of each word and in its end, and where words start.

    A word begins after three line feeds, which no word holds, and ends with one.
    """
    pad = "\n" * (ORDER - 1)
    codes = np.frombuffer("".join(f"{pad}{word}\n" for word in words).encode("utf-32-le", "replace"), "<u4")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(np.r_[0, sizes[:-1]])
    last = np.arange(sizes.sum()) + np.repeat((ORDER - 1) * np.arange(1, len(words) + 1), sizes)
    return codes[last[:, None] + np.arange(1 - ORDER, 1)], starts


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and how often each occurs."""
    _, first, counts = np.unique(row_hashes(grams), return_index=True, return_counts=True)
    return grams[first], counts


def _smoothed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Discounted probabilities by n-gram and back-off weights by context."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once else 0.5
    contexts, which = np.unique(row_hashes(grams[:, :-1]), return_inverse=True)
    totals = np.bincount(which, counts)
    return (
        row_hashes(grams),
        (counts - discount) / totals[which],
        contexts,
        discount * np.bincount(which) / totals,
    )


def _columns(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """One sorted hash array with a column of values for every language."""
    keys = np.unique(np.concatenate([hashes for hashes, _ in parts]))
    values = np.full((len(keys), len(parts)), missing)
    for k, (hashes, own) in enumerate(parts):
        values[np.searchsorted(keys, hashes), k] = own
    return keys, values


@dataclass(frozen=True)
class LanguageModels:
    """Per order: sorted n-gram hashes with probabilities, context hashes with back-off weights."""

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    floor: float
    known: tuple[np.ndarray, np.ndarray]  # all n-grams seen in training, with their final probabilities
    limits: dict[str, float]

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each n-gram's last character in each language, interpolated over all orders."""
        chance = np.full((len(grams), len(self.languages)), self.floor)
        for order, (keys, values, contexts, weights) in enumerate(self.levels, 1):
            own = _found(contexts, weights, row_hashes(grams[:, ORDER - order : -1]), 1.0)
            chance = _found(keys, values, row_hashes(grams[:, ORDER - order :]), 0.0) + own * chance
        return chance

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language spends on each word, and in the last column its length."""
        grams, starts = characters(words)
        chance = _found(*self.known, row_hashes(grams), 0.0)
        new = chance[:, 0] == 0
        chance[new] = self.chances(grams[new])
        spent = np.column_stack([-np.log2(chance), np.ones(len(grams))])
        return np.add.reduceat(spent, starts, axis=0)


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[place] == wanted)[:, None], values[place], missing)


def build(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from the distinct n-grams and their counts of each language."""
    languages = sorted(counts)
    levels, tables = [], {language: counts[language] for language in languages}
    seen = len(np.unique(np.concatenate([grams[:, -1] for grams, _ in counts.values()])))
    for _ in range(ORDER):
        found = [_smoothed(*tables[language]) for language in languages]
        levels.append(
            (*_columns([part[:2] for part in found], 0.0), *_columns([part[2:] for part in found], 1.0))
        )
        # Lower orders count in how many contexts an n-gram occurs, not how often.
        tables = {
            language: distinct(grams[:, 1:]) for language, (grams, _) in tables.items()
        }
    models = LanguageModels(languages, levels[::-1], 1 / (seen + 1), (), {})
    grams, _ = distinct(np.concatenate([grams for grams, _ in counts.values()]))
    return replace(models, known=(row_hashes(grams), models.chances(grams)))


def count_grams(texts: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams and counts per ``lang``, summed in Spark; as many as one language has."""
    names = [f"c{i}" for i in range(ORDER)]

    def count(batches):
        for batch in batches:
            languages, rows = np.array(batch["lang"].to_pylist(), object), batch["text"].to_pylist()
            for language in set(languages):
                words = [w for i in np.flatnonzero(languages == language) for w in (rows[i] or "").lower().split()]
                if words:
                    grams, n = distinct(characters(words)[0])
                    columns = {name: grams[:, i].astype(np.int32) for i, name in enumerate(names)}
                    yield pa.RecordBatch.from_pydict({"lang": [language] * len(n), **columns, "n": n})

    schema = f"lang string, {', '.join(f'{name} int' for name in names)}, n bigint"
    total = texts.select("lang", "text").mapInArrow(count, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    table = total.toPandas()
    return {
        str(language): (own[names].to_numpy().astype(np.uint32), own["n"].to_numpy())
        for language, own in table.groupby("lang")
    }


def train(labelled: DataFrame, most_documents: int = 2000, accepted: float = 0.999) -> LanguageModels:
    """Train on ``doc_id``, ``text`` and ``lang`` (not NULL) of ``labelled``.

    Each language uses about ``most_documents`` documents, chosen by a hash of
    their ids, which bounds the models; smaller languages use all. The limit
    for rejection is the cross-entropy that the share ``accepted`` of these
    texts stays under, plus a tenth. Without any words to learn from, the
    models know no language.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    nothing = LanguageModels([], [], 0.0, (), {})
    if not sizes:
        return nothing
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most_documents / n))])
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("lang")])
    counts = count_grams(sample)
    if not counts:
        return nothing
    models = build(counts)
    scored = with_language(sample, models, "lang").where(F.col("lang") == F.col("lang_pred"))
    limits = scored.groupBy("lang").agg(F.percentile_approx("bits", accepted).alias("bits")).collect()
    return replace(models, limits={row["lang"]: 1.1 * row["bits"] for row in limits})


class _Words(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def with_language(docs: DataFrame, models: LanguageModels, *kept: str) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``bits`` and ``rejected`` of each row of ``docs``.

    ``score`` is the probability of the language among those learned, from at
    most 100 characters' worth of evidence; ``bits`` the cross-entropy per
    character. A text that is NULL or has no letter gets ``und``, score 0 and
    is rejected, and so is every text if the models know no language. ``kept``
    names further columns to keep.
    """
    if not models.languages:
        unknown = F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits")
        return docs.select("doc_id", *kept, *unknown, F.lit(True).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    languages = np.array([*models.languages, UNKNOWN], object)

    @F.arrow_udf("struct<lang_pred:string,score:double,bits:double,rejected:boolean>")
    def identify(column: pa.Array) -> pa.Array:
        models, words = shared.value, _Words()
        table = np.zeros((0, len(models.languages) + 1))
        spent = np.zeros((len(column), len(models.languages) + 1))
        for first in range(0, len(column), TEXTS_AT_ONCE):
            texts = [text or "" for text in column[first : first + TEXTS_AT_ONCE].to_pylist()]
            if len(words) > REMEMBERED_WORDS:
                words, table = _Words(), table[:0]
            used = [
                np.fromiter(map(words.__getitem__, text.lower().split()), np.int32) if any(map(str.isalpha, text)) else None
                for text in texts
            ]
            fresh = list(words)[len(table) :]
            for start in range(0, len(fresh), 20_000):
                table = np.concatenate([table, models.bits(fresh[start : start + 20_000])])
            for i, numbers in enumerate(used, first):
                if numbers is not None:
                    spent[i] = table[numbers].sum(axis=0)
        length = spent[:, -1]
        entropy = spent[:, :-1] / np.maximum(1, length)[:, None]
        best = np.where(length > 0, entropy.argmin(axis=1), len(models.languages))
        least = entropy.min(axis=1)
        weights = np.exp2((least[:, None] - entropy) * np.minimum(length, 100)[:, None])
        limits = np.array([models.limits.get(language, np.inf) for language in models.languages] + [-1.0])
        fields = {
            "lang_pred": pa.array(languages[best], pa.string()),
            "score": pa.array(np.where(length > 0, 1 / weights.sum(axis=1), 0.0)),
            "bits": pa.array(least),
            "rejected": pa.array(least > limits[best]),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return docs.select("doc_id", *kept, identify("text").alias("found")).select("doc_id", *kept, "found.*")
