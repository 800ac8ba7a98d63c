"""Two-sample statistics computed from grouped aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _regularized_beta(x, a, b):
    """I_x(a, b) through the commons-math3 implementation that ships with Spark."""
    call = F.expr(
        "try_reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"CAST({x} AS DOUBLE), CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"
    )
    return call.cast("double")


def welch_ttest(df: DataFrame, value: str, group: str, a, b, alpha: float = 0.05) -> DataFrame:
    """Two-sided unequal-variance t-test of group ``a`` against group ``b``.

    One pass computes count, mean and sample variance per group; t, the Welch-Satterthwaite degrees of
    freedom and the p-value follow in closed form: p = I(df / (df + t^2); df / 2, 1 / 2). The statistic
    is NULL when a group has fewer than two samples or both variances are 0.
    """
    g = F.col(group)
    v = F.col(value)
    stats = df.agg(
        F.count(F.when(g == a, v)).alias("n_a"),
        F.count(F.when(g == b, v)).alias("n_b"),
        F.avg(F.when(g == a, v)).alias("mean_a"),
        F.avg(F.when(g == b, v)).alias("mean_b"),
        F.var_samp(F.when(g == a, v)).alias("va"),
        F.var_samp(F.when(g == b, v)).alias("vb"),
    )
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ~((F.col("va") == 0) & (F.col("vb") == 0))
    u = F.col("va") / F.col("n_a")
    w = F.col("vb") / F.col("n_b")
    stats = stats.withColumns({
        "t_stat": F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(u + w)),
        "df": F.when(ok, (u + w) * (u + w) / (u * u / (F.col("n_a") - 1) + w * w / (F.col("n_b") - 1))),
    })
    stats = stats.withColumn("p_value", F.when(ok, _regularized_beta("df / (df + t_stat * t_stat)", "df / 2", "0.5")))
    return stats.select(
        F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"), "mean_a", "mean_b", "t_stat", "df", "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("significant"),
    )
