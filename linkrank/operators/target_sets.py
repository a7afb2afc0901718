"""Sources grouped by their exact set of targets, so that duplicate sets are compared only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, expr, lit, xxhash64

from linkrank.operators.joins import LookupTable
from linkrank.scratch import materialize


def describe_target_sets(pairs: DataFrame, min_size: int) -> DataFrame:
    """Return one row for each source with at least ``min_size`` targets, given distinct ``src, dst`` pairs.

    The columns are ``src``; ``size``; ``model``, the smallest source id with the same targets; ``twins``, the
    number of such sources; and ``parity``, a 64-bit signature in which each target flips one bit. The Hamming
    distance between two signatures is a lower bound on the number of targets in which the sets differ. Sets
    are identified by their size and a 128-bit XOR of target hashes, so none is ever collected into a list.
    """
    hashes = [bit_xor(xxhash64(lit(salt), "dst")) for salt in ("low", "high")]
    target_sets = pairs.groupBy("src").agg(
        count("*").alias("size"),
        expr("bit_xor(shiftleft(1L, int(xxhash64(dst) & 63))) AS parity"),
        concat_ws(":", count("*"), *hashes).alias("fingerprint"),
    )
    target_sets = materialize(target_sets.filter(col("size") >= min_size))
    groups = target_sets.groupBy("fingerprint").agg(
        F.min("src").alias("model"), count("*").alias("twins")
    )
    duplicates = LookupTable.save(groups.filter("twins > 1"))
    joined = duplicates.attach(target_sets, "fingerprint", "left")
    return materialize(
        joined.selectExpr(
            "src",
            "size",
            "coalesce(model, src) model",
            "coalesce(twins, 1) twins",
            "parity",
        )
    )
