"""Character shingles of lines, their MinHash signatures and bands, in built-in expressions only."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, product
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    substring,
    transform,
    when,
    xxhash64,
)

from linkrank.llm.tables import with_columns_evaluated_once
from linkrank.validation import require_at_least

# With code units of a fixed width a shingle is found at once; in UTF-8 it takes a scan of the line. Signatures use
# the narrower form, in which the rare characters beyond U+FFFF count as two.
_EXACT, _NARROW = ("UTF-32", 4), ("UTF-16BE", 2)
_HASH_BITS = 44
_BIN_BITS = 6
_NUM_ROTATIONS = 1 << 13
_BINS_PER_WORD = 4
# With more choices between bins in one step, its generated method is too long for the JVM to compile.
_CHOICE_BATCH_SIZE = 200


@dataclass(frozen=True)
class LineSimilarity:
    """When two lines are alike, and how hard to look for such pairs.

    Lines are alike if their sets of ``shingle``-character stretches have a Jaccard similarity of ``threshold``
    or more. They are compared if all ``rows`` signature values agree in one of ``bands`` bands. The defaults
    find 99% of the pairs that lie exactly at the threshold, and over 99.99% from 0.9 on.
    """

    threshold: float = 0.8
    shingle: int = 8
    bands: int = 10
    rows: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must lie above 0 and up to 1, not {self.threshold!r}"
            )
        for name in ("shingle", "bands", "rows"):
            require_at_least(name, getattr(self, name), 1)
        if self.rows > 1 << _BIN_BITS:
            raise ValueError(f"rows must be at most {1 << _BIN_BITS}, not {self.rows}")


def hash_shingles(line: str, size: int) -> Column:
    """The 64-bit hashes of a line's shingles, in order. A line shorter than ``size`` is its only shingle."""
    encoding, width = _EXACT

    def hashes(wide: Column) -> Column:
        return transform(
            _shingle_start_positions(wide, size, width),
            lambda start: xxhash64(substring(wide, start, size * width)),
        )

    # As a lambda's argument the encoded line is computed once, and not again for each shingle.
    return transform(array(encode(line, encoding)), hashes)[0]


def band_keys(
    lines: DataFrame, similarity: LineSimilarity, carried: Sequence[str] = ()
) -> DataFrame:
    """Replace the column ``line`` by ``bands``, a hash of each band. The other columns must identify the row.

    This is one-permutation MinHash with densification (Shrivastava, 2017). Every shingle is hashed once, into one
    of ``bands`` bins of ``rows`` cells each, and the signature holds each cell's minimum. An empty cell borrows
    from the others in its bin, and if all are empty, from the first filled bin in an order of its own. A band
    takes its cells from different bins. Nothing is shuffled if ``lines`` is partitioned by an identifying column.

    Minima are compared by digests of 16 bits or more (Li and Koenig, "b-Bit Minwise Hashing", 2010), so one aggregate
    gathers four cells. Equal minima have equal digests: a bucket may gain a line by chance, but never loses one.

    ``carried`` may name integer columns that are not needed to identify the row. Each then passes in a bin of its
    own, and is not hashed and compared again for every shingle.
    """
    keys = [column for column in lines.columns if column not in ("line", *carried)]
    own_bins = {name: 1 - number * _NARROW[1] for number, name in enumerate(carried, 1)}
    bins, cells = similarity.bands, similarity.rows
    hashes = _explode_shingle_hashes(
        lines, similarity.shingle, min(own_bins.values(), default=1)
    )
    in_cell = shiftleft(expr(f"hash div {bins} % {cells}"), _HASH_BITS).bitwiseOR(
        col("hash")
    )
    start = col("start")
    entry = when(start > 0, in_cell)
    for name, own_bin in own_bins.items():
        entry = entry.when(start == own_bin, col(name))
    in_bin = when(start > 0, col("hash") % bins).otherwise(start)
    binned = hashes.select(*keys, in_bin.alias("bin"), entry.alias("entry"))
    own_first = (
        F.min(col("entry").bitwiseXOR(cell << _HASH_BITS)).alias(f"cell_{cell}")
        for cell in range(cells)
    )
    minima = binned.groupBy(*keys, "bin").agg(*own_first)

    per_word = min(cells, _BINS_PER_WORD)
    words = list(batched(range(cells), per_word))
    width = 64 // per_word

    def packed(values: Iterable[Column]) -> Column:
        field = shiftrightunsigned(lit(-1).cast("bigint"), 64 - width)
        parts = (
            value.bitwiseAND(shiftleft(field, place * width))
            for place, value in enumerate(values)
        )
        return reduce(lambda one, other: one.bitwiseOR(other), parts)

    def borrowed(band: int, cell: int) -> Column:
        # An odd stride gives every bin a different turn, and the cell's own bin the first.
        stride = Random(band * cells + cell).randrange(1, _NUM_ROTATIONS, 2)
        own = (band + cell * (cell + 1) // 2) % bins
        in_turn = sorted(
            range(bins), key=lambda other: (other - own) * stride % _NUM_ROTATIONS
        )
        return expr(
            f"coalesce({', '.join(f'bin_{other}_{cell // per_word}' for other in in_turn)})"
        )

    digests = {
        f"word_{n}": packed(xxhash64(f"cell_{cell}") for cell in word)
        for n, word in enumerate(words)
    }
    places = product(range(bins), range(len(words)))
    by_bin = (
        expr(f"max(if(bin = {number}, word_{n}, NULL)) AS bin_{number}_{n}")
        for number, n in places
    )
    restored = (
        expr(f"max(if(bin = {own_bin}, cell_0, NULL))")
        .cast(lines.schema[name].dataType)
        .alias(name)
        for name, own_bin in own_bins.items()
    )
    signed = minima.withColumns(digests).groupBy(*keys).agg(*restored, *by_bin)
    bands = {
        f"band_{band}": xxhash64(
            lit(band),
            *(packed(borrowed(band, cell) for cell in word) for word in words),
        )
        for band in range(bins)
    }
    for some in batched(bands.items(), max(1, _CHOICE_BATCH_SIZE // (bins * cells))):
        signed = with_columns_evaluated_once(signed, **dict(some))
    return signed.select(*keys, *carried, array(*bands).alias("bands"))


def _explode_shingle_hashes(lines: DataFrame, size: int, first: int) -> DataFrame:
    """A row for every shingle of every line, with its ``start`` and ``hash``. A ``first`` below 1 adds spare rows."""
    encoding, width = _NARROW
    wide = with_columns_evaluated_once(lines, wide=encode("line", encoding))
    starts = wide.withColumn(
        "start", explode(_shingle_start_positions(col("wide"), size, width, first))
    )
    hashed = shiftrightunsigned(
        xxhash64(substring("wide", col("start"), size * width)), 64 - _HASH_BITS
    )
    return starts.withColumn("hash", hashed)


def _shingle_start_positions(
    wide: Column, size: int, width: int, first: int = 1
) -> Column:
    return sequence(
        lit(first), greatest(length(wide) - size * width + 1, lit(1)), lit(width)
    )
