"""Noise points of density clustering (DBSCAN, Ester et al., KDD 1996) on a grid.

Noise needs no connected components: a point is noise when it is not a core point
and no core point lies within ``eps`` of it. The test runs on a grid whose cells have
side ``eps / sqrt(d)``, so any two points in one cell are neighbours:

* a cell holding at least ``min_samples`` points makes all of them core points, with
  no distance computed;
* only points of sparser cells look at the cells within reach, by an equi-join on the
  neighbour cell key, and their exact distances decide.

No group is collected into one task, and dense regions produce no pairs. The table of
points with their cell and cell count feeds every later step, so it is checkpointed
once to the session's checkpoint folder instead of being recomputed from the input.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.ml.forest import scaler_stats, standardized
from nightjar.session import work_dir


def density_noise(df: DataFrame, features: Sequence[str], key: Sequence[str],
                  eps: float = 0.3, min_samples: int = 2) -> DataFrame:
    """Rows of ``df`` (by ``key``) that are noise; features are standardised first."""
    features = list(features)
    key = list(key)
    filled = df.select(*key, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f)
                               for f in features])
    means, scales = scaler_stats(filled, features)
    z = standardized(filled, features, means, scales).select(
        *key, *[F.col(f"_z_{f}").alias(f"z{i}") for i, f in enumerate(features)])
    d = len(features)
    side = eps / math.sqrt(d)
    reach = math.ceil(math.sqrt(d))
    zc = [f"z{i}" for i in range(d)]
    cells = z.select(*key, *zc, *[F.floor(F.col(c) / side).alias(f"c{i}") for i, c in enumerate(zc)])
    ccols = [f"c{i}" for i in range(d)]
    counts = cells.groupBy(*ccols).agg(F.count(F.lit(1)).alias("_n"))
    work_dir(df.sparkSession)
    tagged = cells.join(counts, ccols).checkpoint()
    dense = F.col("_n") >= min_samples
    sparse = tagged.filter(~dense)
    offsets = list(itertools.product(range(-reach, reach + 1), repeat=d))
    shifted = F.explode(F.array(*[F.array(*[F.lit(o) for o in off]) for off in offsets]))
    probe = sparse.select(*[F.col(k).alias("p_" + k) for k in key],
                          *[F.col(c).alias("p_" + c) for c in zc],
                          *[F.col(c).alias("p_" + c) for c in ccols], shifted.alias("_off"))
    probe = probe.select("*", *[(F.col("p_" + ccols[i]) + F.col("_off")[i]).alias(ccols[i])
                                for i in range(d)])
    partners = tagged.select(*[F.col(k).alias("q_" + k) for k in key],
                             *[F.col(c).alias("q_" + c) for c in zc], *ccols,
                             (F.col("_n") >= min_samples).alias("q_dense"))
    pairs = probe.join(partners, ccols)
    dist2 = sum((F.col("p_" + c) - F.col("q_" + c)) ** 2 for c in zc)
    same = F.lit(True)
    for k in key:
        same = same & F.col("p_" + k).eqNullSafe(F.col("q_" + k))
    near = pairs.filter(~same & (dist2 <= eps * eps))
    # Neighbour counts of sparse points decide their core status.
    counted = near.groupBy(*["p_" + k for k in key]).agg(F.count(F.lit(1)).alias("_nb"))
    sparse_ids = sparse.select(*[F.col(k).alias("p_" + k) for k in key])
    status = sparse_ids.join(counted, ["p_" + k for k in key], "left").withColumn(
        "_core", F.coalesce(F.col("_nb"), F.lit(0)) + 1 >= min_samples)
    core_sparse = status.filter("_core").select(*[F.col("p_" + k).alias("q_" + k) for k in key],
                                                F.lit(True).alias("_q_core"))
    near_core = (near.join(core_sparse, ["q_" + k for k in key], "left")
                     .filter(F.col("q_dense") | F.coalesce(F.col("_q_core"), F.lit(False)))
                     .select(*["p_" + k for k in key]).distinct())
    noise = (status.filter(~F.col("_core")).select(*["p_" + k for k in key])
                   .join(near_core, ["p_" + k for k in key], "left_anti"))
    return noise.select(*[F.col("p_" + k).alias(k) for k in key])
