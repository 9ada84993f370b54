"""Fit millions of small linear regressions using only column expressions.

Means and covariances are built-in Spark aggregates, so a model can be fitted per group, with
partial aggregation, or per row over a window. The normal equations are then solved on each row
by generated code; no rows are collected and no Python runs on the executors.

Covariances square the condition number, and under steady inflation all price terms are nearly
collinear. A first pass therefore makes an initial estimate (the ``_guess`` columns) of each term's
slope on the first feature, and the moments are computed on the residuals. These estimates cancel
out of the fit and only improve numerical accuracy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_few_rows

# A feature is treated as constant if its standard deviation is below this fraction of its mean.
COLLINEARITY_TOLERANCE = 1e-10
# A feature's residual is treated as rounding error below these fractions of, respectively, its
# values and the standard deviation that went into the covariances.
VALUE_TOLERANCE = 1e-12
DEVIATION_TOLERANCE = 3e-7


@dataclass(frozen=True)
class LinearModel:
    """Ordinary least squares with an intercept.

    ``slopes`` maps each feature column to the name of its coefficient column. With constant or
    collinear features the fit returns the minimum-norm slopes. Features and label must not be
    null.
    """

    label: str
    slopes: Mapping[str, str]

    @property
    def coefficients(self) -> list[str]:
        """Names of the coefficient columns, including the intercept."""
        return ["intercept", *self.slopes.values()]

    def fit(
        self, df: DataFrame, by: Sequence[str], window: WindowSpec | None = None
    ) -> DataFrame:
        """Return one row per group with ``n_rows`` and the fitted coefficients.

        By default this aggregates ``df`` twice and supports groups of any size. For small groups,
        pass a ``window`` spanning each whole group to avoid the second scan.
        """
        if window:
            with_estimates_df = self.guess_over(df, window)
        else:
            with_estimates_df = df.join(
                broadcast_if_few_rows(df.groupBy(*by).agg(*self._guesses())), list(by)
            )
        return self.solve(
            with_estimates_df.groupBy(*by).agg(
                F.count("*").alias("n_rows"), *self.moments()
            )
        )

    def fit_over(
        self, df: DataFrame, window: WindowSpec, where: str | None = None
    ) -> DataFrame:
        """Fit each group on the rows matching ``where`` and add the coefficients to every row."""
        with_estimates_df = self.guess_over(df, window, where)
        return self.solve(with_estimates_df.select("*", *self.moments(where, window)))

    def fit_running(
        self,
        df: DataFrame,
        expanding_window: WindowSpec,
        group_window: WindowSpec,
        predicate: str,
    ) -> DataFrame:
        """Return the rows matching ``predicate``, each with an expanding-window fit up to that row.

        All fits in a group share the initial estimates of the worst-conditioned fit, where the
        first two features are closest to collinear.
        """
        first, second = list(self.slopes)[:2]
        collinearity = F.when(
            F.expr(predicate), F.regr_r2(second, first).over(expanding_window)
        )
        candidates_df = df.select(
            "*",
            collinearity.alias("_closeness"),
            *self._guesses(window=expanding_window),
        )
        shared_estimates = {
            name: F.coalesce(
                F.max_by(name, "_closeness").over(group_window), F.lit(0.0)
            )
            for name in candidates_df.columns
            if name.startswith("_guess")
        }
        moments_df = candidates_df.withColumns(shared_estimates).select(
            "*", *self.moments(window=expanding_window)
        )
        return self.solve(moments_df.filter(predicate).drop("_closeness"))

    def prediction(self, **features: str) -> Column:
        """Return the prediction column. Keyword arguments replace features with SQL expressions."""
        terms = [
            f"{slope} * ({features.get(name, name)})"
            for name, slope in self.slopes.items()
        ]
        return F.expr(" + ".join(["intercept", *terms]))

    def guess_over(
        self, df: DataFrame, window: WindowSpec, where: str | None = None
    ) -> DataFrame:
        """Add the initial slope estimates for :meth:`moments`, using a whole-group window."""
        return df.select("*", *self._guesses(where, window))

    def moments(
        self, where: str | None = None, window: WindowSpec | None = None
    ) -> list[Column]:
        """Return the aggregates for :meth:`solve`. Input rows must have the initial estimates."""
        terms = self._terms(where)
        aggregates = {f"_mean{a}": f"avg({term})" for a, term in enumerate(terms)}
        for a in range(1, len(terms)):
            terms[a] = f"{terms[a]} - _guess{a} * {terms[0]}"
            aggregates[f"_weight{a}_0"] = f"first(_guess{a})"
        for a in range(len(self.slopes)):
            for b in range(a, len(terms)):
                aggregates[f"_cov{a}_{b}"] = f"covar_pop({terms[a]}, {terms[b]})"
        return [_aggregate(sql, window).alias(name) for name, sql in aggregates.items()]

    def solve(self, moments_df: DataFrame) -> DataFrame:
        """Replace the columns produced by :meth:`moments` with the coefficients.

        Runs Gram-Schmidt on the covariances, with the label as the last term. ``_weight{a}_{i}`` is
        the multiple of feature i subtracted from term a, so the label's weights are the slopes.
        """
        label_idx = len(self.slopes)
        temp_prefixes = ("_mean", "_cov", "_weight", "_guess")
        passthrough_cols = [
            f"`{name}`"
            for name in moments_df.columns
            if not name.startswith(temp_prefixes)
        ]
        df = _with_sql_columns(
            moments_df,
            {f"_noise{i}": _noise_threshold_sql(i) for i in range(label_idx)},
        )
        for feature_idx in range(label_idx):
            df = _eliminate_feature(
                df, feature_idx, range(feature_idx + 1, label_idx + 1)
            )
        explained_mean = " + ".join(
            f"_weight{label_idx}_{i} * _mean{i}" for i in range(label_idx)
        )
        return df.selectExpr(
            *passthrough_cols,
            f"_mean{label_idx} - ({explained_mean}) AS intercept",
            *(
                f"_weight{label_idx}_{i} AS {name}"
                for i, name in enumerate(self.slopes.values())
            ),
        )

    def _terms(self, where: str | None) -> list[str]:
        terms = [*self.slopes, self.label]
        return [f"if({where}, {term}, NULL)" for term in terms] if where else terms

    def _guesses(
        self, where: str | None = None, window: WindowSpec | None = None
    ) -> list[Column]:
        first, *remaining_terms = self._terms(where)
        variance = _aggregate(f"covar_pop({first}, {first})", window)
        has_variance = (
            variance
            > (COLLINEARITY_TOLERANCE * _aggregate(f"avg({first})", window)) ** 2
        )
        return [
            F.when(
                has_variance,
                _aggregate(f"covar_pop({first}, {term})", window) / variance,
            )
            .otherwise(0.0)
            .alias(f"_guess{a}")
            for a, term in enumerate(remaining_terms, 1)
        ]


def _aggregate(sql: str, window: WindowSpec | None) -> Column:
    return F.expr(sql).over(window) if window else F.expr(sql)


def _noise_threshold_sql(i: int) -> str:
    """Build SQL for the standard deviation below which feature i's residual is rounding error."""
    residual_std = f"sqrt(_cov{i}_{i})"
    abs_mean = f"abs(_mean{i})"
    total_std = (
        f"({residual_std} + abs(_weight{i}_0) * sqrt(_cov0_0))" if i else residual_std
    )
    # Covariances also lose precision when their terms are far from zero.
    offset = f"abs(_mean{i} - _weight{i}_0 * _mean0)" if i else abs_mean
    rounding_error = (
        f"{DEVIATION_TOLERANCE} * sqrt({residual_std} * ({residual_std} + {offset}))"
    )
    rounding_error += f" + {VALUE_TOLERANCE} * ({abs_mean} + {total_std})"
    return f"if({total_std} > {COLLINEARITY_TOLERANCE} * {abs_mean}, {rounding_error}, {COLLINEARITY_TOLERANCE} * {abs_mean})"


def _eliminate_feature(df: DataFrame, j: int, remaining_terms: range) -> DataFrame:
    """Subtract from each remaining term its projection onto the residual of feature j.

    If the residual is only rounding error, any coefficient fits equally well. The one that
    minimises the norm of the weights is then used, which gives the minimum-norm solution.
    """
    prev_features = range(j)
    has_variance = f"sqrt(greatest(_cov{j}_{j}, 0D)) > _noise{j}"

    def dot_product_sql(a: int) -> str:
        return (
            " + ".join(f"_weight{a}_{i} * _weight{j}_{i}" for i in prev_features)
            or "0D"
        )

    projections = {
        f"_share{a}": (
            f"if({has_variance}, _cov{j}_{a} / _cov{j}_{j}, ({dot_product_sql(a)}) / (1D + {dot_product_sql(j)}))"
        )
        for a in remaining_terms
    }
    updates = {}
    for a in remaining_terms:
        refined_estimate = f"if(_varies, _weight{a}_0 + _share{a}, 0D)"
        updates[f"_weight{a}_{j}"] = f"_share{a}" if j else refined_estimate
        for i in prev_features:
            updates[f"_weight{a}_{i}"] = f"_weight{a}_{i} - _share{a} * _weight{j}_{i}"
    for a in remaining_terms[:-1]:
        multiplier = f"if(_varies, _share{a}, 0D)"
        updates[f"_noise{a}"] = f"_noise{a} + abs({multiplier}) * _noise{j}"
        for b in range(a, remaining_terms.stop):
            updates[f"_cov{a}_{b}"] = f"_cov{a}_{b} - {multiplier} * _cov{j}_{b}"
    return _with_sql_columns(
        _with_sql_columns(df, {"_varies": has_variance, **projections}), updates
    )


def _with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})
