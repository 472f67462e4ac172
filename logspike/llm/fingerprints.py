"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance.

Text is split into k-mers, each tagged with its occurrence number to distinguish repeats. Each
signature value selects the smallest few k-mers under its own permutation, sorts them by position
and hashes the tuple. Two texts share a value only if those k-mers match in the same order, so
moving a passage lowers their similarity, which standard MinHash would not detect.

The permutations are evenly spaced rotations of a single hash ring. Each is uniform, and all share
one sort. Signatures are computed per row using only built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from logspike.llm.columns import (
    WORD_PATTERN,
    unused_column_names,
    with_column_evaluated_once,
    extract_words,
)

CHARACTER_PATTERN = "(?s)."


@dataclass(frozen=True)
class OrderMinHash:
    """Compute signatures of ``values`` hashes, each over ``tuple_size`` k-mers of ``k`` tokens.

    ``unit`` is the token regex. It defaults to words; use :data:`CHARACTER_PATTERN` for characters.
    """

    k: int = 2
    tuple_size: int = 2
    values: int = 64
    unit: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.values) < 1:
            raise ValueError("k, tuple_size and values must be positive")

    def sign(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "signature"
    ) -> DataFrame:
        """Add ``output_col`` containing the signature of ``text_col`` as an integer array.

        Null text is treated as empty, and text with fewer than ``k`` tokens forms a single k-mer.
        Text is never truncated. Identical texts and duplicate rows get identical signatures, and
        empty input gives empty output. Columns other than ``output_col`` pass through unchanged.
        """
        temp_cols = unused_column_names(
            docs, "units", "kmers", "grouped", "firsts", "keys", "ring", "marks"
        )
        tokens, kmers, sorted_kmers, run_bounds, keys, ring, ring_points = map(
            col, temp_cols
        )
        exprs = (
            extract_words(text_col, self.unit),
            self._kmers(tokens),
            sort_array(arrays_zip(kmers.alias("kmer"), _indexes(kmers).alias("place"))),
            _run_bounds(sorted_kmers),
            self._ring_keys(sorted_kmers, run_bounds),
            sort_array(
                arrays_zip(keys.alias("key"), sorted_kmers.place.alias("place"))
            ).place,
            sort_array(concat(keys, self._rotations())),
        )
        for name, expr in zip(temp_cols, exprs):
            docs = with_column_evaluated_once(docs, name, expr)
        return with_column_evaluated_once(
            docs, output_col, self._signature(kmers, ring, ring_points)
        ).drop(*temp_cols)

    def _kmers(self, tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - self.k, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(*(get(tokens, start + n) for n in range(self.k))),
        )

    def _ring_keys(self, sorted_kmers: Column, run_bounds: Column) -> Column:
        """Hash each (k-mer, occurrence number) pair to an odd ring key."""
        runs = sequence(lit(1), size(run_bounds) - 1)
        occurrences = transform(
            runs,
            lambda run: sequence(lit(1), run_bounds[run] - run_bounds[run - 1], lit(1)),
        )
        return zip_with(
            sorted_kmers.kmer,
            flatten(occurrences),
            lambda kmer, occurrence: xxhash64(
                lit(self.seed), kmer, occurrence
            ).bitwiseOR(1),
        )

    def _rotations(self) -> Column:
        """Return each permutation's start offset on the ring. Offsets are even; keys are odd."""
        spacing = 2**63 // self.values * 2
        return lit([n * spacing - 2**63 for n in range(self.values)])

    def _signature(self, kmers: Column, ring: Column, ring_points: Column) -> Column:
        def hash_rotation(point_index: Column, rotation: Column) -> Column:
            ring_start = point_index - rotation
            positions = array(
                *(ring[(ring_start + n) % size(ring)] for n in range(self.tuple_size))
            )
            return F.hash(
                rotation,
                transform(sort_array(positions), lambda position: kmers[position]),
            )

        starts = F.filter(
            _indexes(ring_points), lambda index: ring_points[index].bitwiseAND(1) == 0
        )
        return transform(starts, hash_rotation)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching values in two signatures built with the same parameters."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return size(F.filter(matches, lambda is_match: is_match)) / size(left)


def as_hex(signature: Column | str) -> Column:
    """Encode a signature as a string with eight lowercase hexadecimal digits per value."""
    digits = transform(signature, lambda value: lpad(F.hex(pmod(value, 2**32)), 8, "0"))
    return lower(concat_ws("", digits))


def _indexes(items: Column) -> Column:
    return sequence(lit(0), size(items) - 1)


def _run_bounds(sorted_kmers: Column) -> Column:
    """Return the start index of each run of equal k-mers, followed by the end of the last run."""
    return F.filter(
        sequence(lit(0), size(sorted_kmers)),
        lambda index: ~get(sorted_kmers, index).kmer.eqNullSafe(
            get(sorted_kmers, index - 1).kmer
        ),
    )
