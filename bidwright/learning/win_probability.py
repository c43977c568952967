"""Auction win probability as a function of bid price and number of bidders."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidwright.operators.auction import auction_order, explode_candidates, rank_value
from bidwright.operators.joins import LookupTable
from bidwright.session import create_small_df
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize

TERMS = ["intercept", "log_price", "log_entrants"]

# Newton's method converges quadratically, so the error left after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def win_probability_model(
    spark: SparkSession, data: Locations, penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression of winning on ln(price) and ln(number of entrants) and return its coefficients.

    Each candidate with a positive score and price is a training example. The fit minimises the mean log loss
    plus an L2 term of `penalty` times the squared slopes. The result is empty unless there are both winners and losers.
    """
    inputs = Inputs(spark, data)
    bidders = LookupTable(inputs.prices().filter(F.col("bid_price") > 0), "pid")
    entrants = bidders.join(
        explode_candidates(inputs.events()).filter(F.col("score") > 0)
    )
    auction_window = Window.partitionBy("msg_id")
    examples = entrants.withColumn("rank_value", rank_value()).select(
        F.lit(1.0).alias("intercept"),
        F.log("bid_price").alias("log_price"),
        F.log(F.count("*").over(auction_window)).alias("log_entrants"),
        (F.row_number().over(auction_window.orderBy(*auction_order())) == 1)
        .cast("double")
        .alias("won"),
    )
    # Collapse duplicate examples into weighted rows, so the cost of fitting does not grow with the number of auctions.
    weighted_examples = materialize(
        examples.groupBy(*examples.columns).agg(F.count("*").alias("n"))
    )
    n_examples, has_both_classes = weighted_examples.agg(
        F.sum("n"), F.min("won") < F.max("won")
    ).collect()[0]

    coefficients = (
        zip(TERMS, _fit(weighted_examples, penalty).tolist())
        if has_both_classes
        else []
    )
    rows = [(term, coefficient, n_examples) for term, coefficient in coefficients]
    return create_small_df(
        spark, rows, "term string, coefficient double, n_examples bigint"
    )


def _fit(weighted_examples: DataFrame, penalty: float) -> np.ndarray:
    """Fit by Newton's method with step halving. For three terms it needs far fewer passes than MLlib's L-BFGS."""
    ridge = np.diag([0.0, 2 * penalty, 2 * penalty])
    coefficients = np.zeros(len(TERMS))
    step = np.zeros(len(TERMS))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial = coefficients + step
        loss, gradient, hessian = _loss_and_derivatives(weighted_examples, trial)
        loss += trial @ ridge @ trial / 2
        if loss > best_loss and not np.isclose(loss, best_loss):
            step /= 2
            continue
        coefficients, best_loss = trial, loss
        step = -np.linalg.solve(hessian + ridge, gradient + ridge @ coefficients)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step
    raise ArithmeticError(f"the win model did not converge in {_MAX_ITERATIONS} steps")


def _loss_and_derivatives(
    weighted_examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    logit = " + ".join(
        f"({value!r}D) * {term}" for term, value in zip(TERMS, coefficients.tolist())
    )
    predictions = weighted_examples.selectExpr(
        "*", f"{logit} AS odds", "1 / (1 + exp(-odds)) AS chance"
    )
    terms = [
        "greatest(odds, 0) - won * odds + log1p(exp(-abs(odds)))",
        *(f"(chance - won) * {term}" for term in TERMS),
        *(f"chance * (1 - chance) * {a} * {b}" for a in TERMS for b in TERMS),
    ]
    loss, *derivatives = predictions.selectExpr(
        *(f"sum(n * ({term})) / sum(n)" for term in terms)
    ).collect()[0]
    gradient, *hessian = np.reshape(derivatives, (-1, len(TERMS)))
    return loss, gradient, np.array(hessian)
