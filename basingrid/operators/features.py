"""Labels, derived features, splits and scaling for tables with one row per cell."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.values import (
    all_present,
    any_present,
    quoted,
    sql_double_literal,
    sql_product,
)
from basingrid.layers import (
    DEFAULT_LEVEL,
    FLASH_LAYERS,
    RIVERINE_FEATURES,
    THRESHOLD_RUNOFF,
)
from basingrid.operators.grid import expand_tiles
from basingrid.workspace import collect_bounded, spread

CELL_KEY = ("huc", "pos")
TEST_FRACTION = 0.05


def label_by_return_period(years: float, heatmap: str = "heatmap_pluvial") -> Column:
    """Return ``'1'`` if annual flood probability is present and exceeds 1/years, else ``'0'``."""
    is_flooded = all_present([heatmap]) & (F.col(heatmap).cast("double") > 1 / years)
    return F.when(is_flooded, "1").otherwise("0")


def label_by_runoff(runoff: Column | float = DEFAULT_LEVEL) -> Column:
    """Return 1 if the cell's threshold runoff is strictly below ``runoff``, else 0."""
    return F.when(F.col(THRESHOLD_RUNOFF).cast("double") < runoff, 1).otherwise(0)


def is_usable(flood_type: str) -> Column:
    """Check whether a training row has all of its features and a valid label."""
    features = get_feature_names(flood_type)
    if flood_type == "flash":
        return all_present((*features, THRESHOLD_RUNOFF))
    return all_present(features) & F.expr("(label in ('0', '1')) is true")


def get_feature_names(flood_type: str) -> tuple[str, ...]:
    """Return the model's feature names for ``flash`` or ``riverine`` floods."""
    if flood_type not in ("flash", "riverine"):
        raise ValueError(
            f"The flood type must be 'flash' or 'riverine', not {flood_type!r}"
        )
    return FLASH_LAYERS if flood_type == "flash" else RIVERINE_FEATURES


def get_labelled_cells(
    cells: DataFrame, flood_type: str, runoff: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return the usable rows of a training table with an integer ``label`` column."""
    label = (
        label_by_runoff(runoff)
        if flood_type == "flash"
        else F.expr("if(label = '1', 1, 0)")
    )
    return cells.filter(is_usable(flood_type)).withColumn("label", label)


def _add_products(
    cells: DataFrame, products: Sequence[tuple[str, Sequence[str]]]
) -> DataFrame:
    output_cols = [*cells.columns, *(name for name, _ in products)]
    duplicate_cols = sorted(
        {name for name, _ in products if output_cols.count(name) > 1}
    )
    if duplicate_cols:
        raise ValueError(
            f"Derived columns would clash with others: {', '.join(duplicate_cols)}"
        )
    # Multiplying two floats gives the same float result with or without casting to double first.
    float_cols = {name for name, dtype in cells.dtypes if dtype == "float"}
    product_exprs = [
        (
            " * ".join(map(quoted, pair))
            if float_cols.issuperset(pair)
            else f"float({sql_product(pair)})"
        )
        for _, pair in products
    ]
    aliased_exprs = (
        f"{expr} as {quoted(name)}" for expr, (name, _) in zip(product_exprs, products)
    )
    return cells.selectExpr("*", *aliased_exprs)


def add_interactions(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a float product column ``a_b`` for every pair of ``columns``."""
    return _add_products(
        cells, [(f"{a}_{b}", (a, b)) for a, b in combinations(columns, 2)]
    )


def add_squares(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a float column ``a_2`` with the square of each of ``columns``."""
    return _add_products(cells, [(f"{a}_2", (a, a)) for a in columns])


def drop_buffer_cells(cells: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Drop buffer cells, which have no value in any of the layers."""
    return cells.filter(any_present(layers))


def filter_buffer_cells(cells: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Return only the buffer cells, the complement of ``drop_buffer_cells``."""
    return cells.filter(~any_present(layers))


def build_features(
    tiles: DataFrame,
    layers: Sequence[str] = FLASH_LAYERS,
    heatmap: str = "heatmap_pluvial",
    keep_buffer: bool = False,
) -> DataFrame:
    """Expand tiles into placed cells with layers, the heatmap, and layer interactions and squares.

    With ``keep_buffer``, buffer cells are retained with null features so that the result can still
    be reshaped into its grid.
    """
    layers = [layer for layer in layers if layer != heatmap]
    cells = expand_tiles(tiles, [*layers, heatmap])
    if not keep_buffer:
        cells = drop_buffer_cells(cells, [*layers, heatmap])
    return add_squares(add_interactions(cells, layers), layers)


def add_polynomial_terms(
    cells: DataFrame, features: Sequence[str], degree: int
) -> DataFrame:
    """Add ``terms``, an array of the polynomial terms of non-missing features in monomial order."""
    feature_vector = array_to_vector(F.array(*features).cast("array<double>"))
    expansion = PolynomialExpansion(degree=degree, inputCol="_raw", outputCol="terms")
    expanded_df = expansion.transform(spread(cells).withColumn("_raw", feature_vector))
    return expanded_df.withColumn("terms", vector_to_array("terms")).drop("_raw")


def _hash_bucket(
    salt: str, seed: int, key_cols: Sequence[str], n_buckets: int
) -> Column:
    """Hash the salt, seed and key columns to a deterministic bucket in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(F.lit(f"{salt} {seed}"), *key_cols), F.lit(n_buckets))


def assign_split(
    seed: int = 1,
    key_cols: Sequence[str] = CELL_KEY,
    test_fraction: float = TEST_FRACTION,
) -> Column:
    """Assign a pseudorandom fraction of the keys to ``'test'`` and the rest to ``'train'``.

    The split is based on a hash of the keys, so it needs no shuffle, keeps all rows of a cell in
    the same split, and is reproducible across jobs regardless of input order or partitioning.
    """
    n_buckets = 1_000_000
    is_test = (
        _hash_bucket("split", seed, key_cols, n_buckets) < test_fraction * n_buckets
    )
    return F.when(is_test, "test").otherwise("train")


def assign_fold(
    n_folds: int, seed: int = 1, key_cols: Sequence[str] = CELL_KEY
) -> Column:
    """Assign a zero-based cross-validation fold by key hash, independently of ``assign_split``."""
    return _hash_bucket("fold", seed, key_cols, n_folds).cast("int")


def compute_feature_means(
    cells: DataFrame, features: Sequence[str]
) -> Mapping[str, float]:
    """Compute the mean of each feature, defaulting to 0 if there are no rows."""
    means = cells.selectExpr(
        *(f"coalesce(avg({quoted(name)}), 0)" for name in features)
    ).first()
    return dict(zip(features, means))


def fit_scaler(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with ``ordinal``, ``mean`` and sample standard ``deviation``."""
    stats_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.expr(f"avg({quoted(name)}) as mean"),
            F.expr(f"coalesce(stddev_samp({quoted(name)}), 0) as deviation"),
        )
        for name in features
    ]
    return (
        cells.agg(F.array(*stats_structs).alias("scales"))
        .selectExpr("posexplode(scales) as (ordinal, scale)")
        .select("ordinal", "scale.*")
    )


def standardize(
    cells: DataFrame, scaler: DataFrame, max_features: int = 10_000
) -> DataFrame:
    """Add ``features``, an array of centred and scaled values. Zero-variance features map to 0.

    The scaler is inlined in the query plan, so it is rejected if it exceeds ``max_features`` rows.
    """
    scaled_exprs = [
        (
            f"({quoted(row.feature)} - {sql_double_literal(row.mean)}) / {sql_double_literal(row.deviation)}"
            if row.deviation
            else "0D"
        )
        for row in collect_bounded(scaler.orderBy("ordinal"), max_features, "features")
    ]
    return cells.withColumn("features", F.expr(f"array({', '.join(scaled_exprs)})"))


def compute_correlations(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass; null if either feature is constant."""
    # Plain sums are several times faster than running covariances, and equally accurate once the
    # values are shifted by a reference row.
    offsets = cells.select(*features).first() or [0] * len(features)
    shifted_df = cells.selectExpr(
        *(
            f"{quoted(name)} - {sql_double_literal(offset)} as {quoted(name)}"
            for name, offset in zip(features, offsets)
        )
    )

    def comoment_sql(a: str, b: str) -> str:
        a, b = quoted(a), quoted(b)
        return f"(sum({a} * {b}) - try_divide(sum({a}) * sum({b}), count(1)))"

    pair_structs = [
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            F.expr("count(1) as n_records"),
            F.expr(
                f"try_divide({comoment_sql(a, b)}, sqrt({comoment_sql(a, a)} * {comoment_sql(b, b)}))"
                " as correlation"
            ),
        )
        for a, b in combinations(features, 2)
    ]
    return shifted_df.agg(F.array(*pair_structs).alias("pairs")).select(
        F.inline("pairs")
    )


def compute_f_scores(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the class counts, class means and one-way ANOVA F statistic for each feature."""

    def build_class_stats(name: str, label: int) -> Column:
        value = f"if(label = {label}, {quoted(name)}, null)"
        return F.expr(
            f"struct(count({value}) as n, avg({value}) as mean, var_pop({value}) as var)"
        )

    stats_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            build_class_stats(name, 1).alias("wet"),
            build_class_stats(name, 0).alias("dry"),
        )
        for name in features
    ]
    ss_between = "wet.n / (wet.n + dry.n) * dry.n * pow(wet.mean - dry.mean, 2)"
    ss_within = "wet.n * wet.var + dry.n * dry.var"
    return (
        cells.agg(F.array(*stats_structs).alias("features"))
        .select(F.inline("features"))
        .selectExpr(
            "feature",
            "wet.n as n_flooded",
            "dry.n as n_dry",
            "wet.mean as mean_flooded",
            "dry.mean as mean_dry",
            f"if({ss_within} > 0, {ss_between} / ({ss_within}) * (wet.n + dry.n - 2), null) as f_score",
        )
    )
