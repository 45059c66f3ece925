"""Customer lapse (churn) prediction."""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.dates import date_literal
from tillbook.functions.expressions import named_exprs
from tillbook.models.classifier import add_probability, fit_classifier
from tillbook.workspace import materialize

_RECENCY = "datediff(as_of, last_order_date)"
_TENURE = "datediff(as_of, first_order_date)"

_FEATURES = {
    "silence": f"ln({_RECENCY} + 7)",
    "visits_missed": f"log1p({_RECENCY} * visits / ({_TENURE} - {_RECENCY} + 90))",
    "visits_last_half_year": "log1p(visits_182d)",
    "visits_last_year": "log1p(visits_365d)",
    "newness": f"exp(-{_TENURE} / 180)",
    "season": "string(month(as_of))",
}


def predict_customer_lapse(
    fact: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each customer's probability of placing no order in the horizon starting at ``cutoff``.

    The model is trained on historical customer snapshots whose horizons end by the cutoff: the
    latest such snapshot, and the latest from the cutoff's calendar month. The returned ``lapsed``
    column is the outcome observed from the cutoff onwards and is not used for training.
    """
    seasonal_lag = 12 * -(-horizon_months // 12)
    months_back = ", ".join(map(str, sorted({0, horizon_months, seasonal_lag})))
    before_snapshot = "order_date < as_of"
    snapshots = materialize(
        fact.select("customer_name", "order_date")
        .dropna()
        .distinct()
        .selectExpr("*", f"explode(array({months_back})) AS months_back")
        .selectExpr("*", f"add_months({date_literal(cutoff)}, -months_back) AS as_of")
        .filter(f"order_date < add_months(as_of, {horizon_months})")
        .groupBy("customer_name", "months_back", "as_of")
        .agg(
            *named_exprs(
                first_order_date="min(order_date)",
                last_order_date=f"max(order_date) FILTER (WHERE {before_snapshot})",
                visits=f"count_if({before_snapshot})",
                visits_182d="count_if(datediff(as_of, order_date) BETWEEN 1 AND 182)",
                visits_365d="count_if(datediff(as_of, order_date) BETWEEN 1 AND 365)",
                lapsed=f"bool_and({before_snapshot})",
            )
        )
        .filter("visits > 0")
        .select(
            "customer_name",
            "months_back",
            "last_order_date",
            "lapsed",
            *named_exprs(**_FEATURES),
        )
    )
    model = fit_classifier(
        snapshots.filter("months_back > 0"), list(_FEATURES), "lapsed"
    )
    scored = add_probability(
        snapshots.filter("months_back = 0"), model, "lapse_probability"
    )
    return scored.select(
        "customer_name", "last_order_date", "lapsed", "lapse_probability"
    )
