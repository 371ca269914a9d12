"""Filter out texts that are too short, too repetitive, or outliers within their group.

Each text's statistics are transformed into a feature vector. For each language and source, the
minimum covariance determinant (MCD) gives a centre and covariance that are robust to outliers,
and texts with too large a Mahalanobis distance are rejected. Each group is hash-partitioned into
blocks that act as random samples. Inliers are found per block and their moments are summed, so
all rows are considered without any task holding a whole group.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from epiledger.llm.arrays import list_array
from epiledger.llm.joins import content_key, join_findings, join_lookup
from epiledger.llm.robust_covariance import (
    INLIER_QUANTILE,
    chi_square_quantile,
    consistency_factor,
    mcd_inliers,
    whitening,
)
from epiledger.llm.text_statistics import STATISTICS, text_statistics
from epiledger.storage import write_table

# Feature expressions and their minimum standard deviations. Sizes are log-transformed and
# proportions use the arcsine square root transform to stabilise their variance.
_FEATURE_MIN_SPREADS = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_digits / word_chars))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}
_MIN_SPREADS = np.array(list(_FEATURE_MIN_SPREADS.values()))
_DIMENSIONS = len(_FEATURE_MIN_SPREADS)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter for documents with ``doc_id``, ``text``, ``lang`` and ``source``.

    Estimates are fitted on deduplicated texts that pass the base rules. A null language or source
    forms its own group. A group with fewer than ``min_group_texts`` distinct texts is too small to
    fit, so it falls back to the language-level estimate and then to the corpus-level one; if the
    corpus is also too small, the distance is null and the text is kept.
    ``tail`` is the expected rejection rate under a normal distribution, and ``block_rows`` is the
    target number of rows per block.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    tail: float = 1e-4
    min_group_texts: int = 50
    block_rows: int = 1_000

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, statistics, ``base_failed``, ``kept`` and ``distance``.

        Null and empty texts have no words, so they fail the base rules. Long texts are not
        truncated. Duplicate rows and null IDs are evaluated normally, other columns are ignored,
        and empty input gives empty output.
        """
        scopes = {
            "by_source": _scope_key("lang", "source"),
            "by_language": _scope_key("lang"),
            "by_corpus": lit(0).cast("long"),
        }
        counts_df = docs.select(
            "doc_id",
            text_statistics("text").alias("counts"),
            *(scope.alias(name) for name, scope in scopes.items()),
        )
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        features = array(*map(expr, _FEATURE_MIN_SPREADS))
        stats_df = write_table(
            counts_df.select("doc_id", "counts.*", *scopes)
            .withColumn(
                "base_failed",
                (F.col("n_words") < max(self.min_words, 1)) | is_repetitive,
            )
            .withColumn("point", when(~F.col("base_failed"), features)),
            "text_statistics",
        )
        points = stats_df.filter("NOT base_failed").select(
            "point", explode(array(*scopes))
        )
        estimates = write_table(
            self._estimates(points.toDF("point", "scope")), "estimates"
        )
        num_estimates = estimates.count()
        for name in scopes:
            lookup_df = estimates.toDF(name, f"estimate_{name}")
            stats_df = join_lookup(
                stats_df, lookup_df, name, struct("doc_id", "point"), num_estimates
            )

        cutoff = chi_square_quantile(1 - self.tail, _DIMENSIONS) ** 0.5
        is_inlier = coalesce(F.col("distance") <= cutoff, lit(True))
        return (
            stats_df.withColumn(
                "estimate", coalesce(*(f"estimate_{name}" for name in scopes))
            )
            .withColumn(
                "distance", _mahalanobis_distance(F.col("point"), F.col("estimate"))
            )
            .withColumn("kept", ~F.col("base_failed") & is_inlier)
            .select(
                "doc_id",
                *STATISTICS[:5],
                "base_failed",
                "kept",
                "distance",
                *STATISTICS[5:],
            )
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all columns."""
        row_key = content_key("doc_id", "text", "lang", "source")
        report = self.report(
            docs.select(row_key.alias("doc_id"), "text", "lang", "source")
        )
        rejected_keys = report.filter("NOT kept").select(
            F.col("doc_id").alias("row_key")
        )
        return join_findings(
            docs, write_table(rejected_keys, "rejected"), row_key, "left_anti"
        )

    def _estimates(self, points: DataFrame) -> DataFrame:
        """Estimate the centre and whitening matrix of each scope that has enough texts."""
        points = points.distinct()
        sizes = (
            points.groupBy("scope")
            .count()
            .filter(F.col("count") >= self.min_group_texts)
        )
        sizes = write_table(sizes, "scope_sizes")
        block_id = pmod(xxhash64("point"), ceil(F.col("count") / self.block_rows))
        moment_indices = range((_DIMENSIONS + 1) ** 2)
        pooled_moments = (
            join_lookup(points, sizes, "scope", "point", sizes.count())
            .dropna(subset="count")
            .select("scope", block_id.alias("block"), "point")
            .groupBy("scope", "block")
            .applyInArrow(_inlier_moments, "scope long, moments array<double>")
            .groupBy("scope")
            .agg(
                array(*(F.sum(F.col("moments")[i]) for i in moment_indices)).alias(
                    "moments"
                )
            )
        )
        moments = F.col("moments")
        centre = transform(
            F.slice(moments, 2, _DIMENSIONS), lambda total: total / moments[0]
        )
        matrix = arrow_udf(_whitening_matrices, "array<double>")(moments)
        return pooled_moments.select(
            "scope",
            struct(centre.alias("centre"), matrix.alias("whitening")).alias("estimate"),
        )


def _scope_key(*columns: str) -> Column:
    return xxhash64(lit(len(columns)), to_json(struct(*columns)))


def _inlier_moments(block: pa.Table) -> pa.Table:
    """Sum outer products of ``(1, point)`` over inliers to get count, sums and cross products."""
    points = (
        block["point"].combine_chunks().flatten().to_numpy().reshape(-1, _DIMENSIONS)
    )
    inliers = np.insert(mcd_inliers(points, _MIN_SPREADS), 0, 1, axis=1)
    return pa.table(
        {"scope": block["scope"][:1], "moments": [(inliers.T @ inliers).ravel()]}
    )


def _whitening_matrices(moments: pa.Array) -> pa.Array:
    sums = moments.flatten().to_numpy().reshape(-1, _DIMENSIONS + 1, _DIMENSIONS + 1)
    means = sums / sums[:, :1, :1]
    covariances = means[:, 1:, 1:] - means[:, 1:, :1] * means[:, :1, 1:]
    matrices = whitening(
        covariances * consistency_factor(INLIER_QUANTILE, _DIMENSIONS), _MIN_SPREADS
    )
    return list_array(np.arange(len(moments) + 1) * _DIMENSIONS**2, matrices.ravel())


def _mahalanobis_distance(point: Column, estimate: Column) -> Column:
    centred = [point[axis] - estimate["centre"][axis] for axis in range(_DIMENSIONS)]
    whitened = [
        reduce(
            add,
            (
                estimate["whitening"][row * _DIMENSIONS + col] * centred[col]
                for col in cols
            ),
        )
        for row, cols in enumerate(range(i + 1) for i in range(_DIMENSIONS))
    ]
    return sqrt(reduce(add, (F.pow(value, 2) for value in whitened)))
