"""The app of a whole flow, from the stored scores of its packets, and how soon it was settled.

A flow's verdict after k scores is the class with the highest sum of probabilities over the first k.
Sums are carried along the flow from time bucket to time bucket, as a flow may hold a large share of
all packets: each bucket's scores are added up once, running sums over the buckets say what every
bucket starts from, and within a bucket the scores are then walked in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import argmax_index, floor_div
from flowlens.operators.common import broadcast_if_small, with_flow_key
from flowlens.operators.scores import class_dictionary, latest_scores
from flowlens.operators.sequence import DEFAULT_BUCKET_NS, FLOW_ORDER
from flowlens.schema import FLOW_KEY, PACKET_ID

# Sums of probabilities are compared at this many decimals, so that their order of adding does not matter.
DECIMALS = 6

_FLOW = ("model_id", *FLOW_KEY)


def _winner(sums: Column) -> Column:
    return argmax_index(F.transform(sums, lambda s: F.round(s, DECIMALS)))


def _added(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def scores_in_flows(clean: DataFrame, model_scores: DataFrame, bucket_ns: int) -> DataFrame:
    """Current scores of clean packets by model, flow and time bucket: ``scores`` in flow order and their ``sums``.

    Vectors of a model are filled up with zeros to the length of its longest.
    """
    current = latest_scores(model_scores).where("probability is not null")
    classes = current.groupBy("model_id").agg(F.max(F.size("probability")).alias("_classes"))
    filled = F.transform(
        F.sequence(F.lit(1), F.col("_classes")),
        lambda i: F.coalesce(F.try_element_at("probability", i), F.lit(0.0)),
    )
    packets = with_flow_key(clean).select(*FLOW_ORDER, *FLOW_KEY, floor_div("timestamp_ns", bucket_ns).alias("_bucket"))
    rows = current.join(broadcast_if_small(classes.where("_classes > 0")), "model_id").join(packets, list(PACKET_ID))
    buckets = rows.groupBy(*_FLOW, "_bucket").agg(
        F.sort_array(F.collect_list(F.struct(*FLOW_ORDER, filled.alias("p")))).alias("_rows")
    )
    scores = F.transform("_rows", lambda r: r["p"])
    nothing = F.transform(F.col("_rows")[0]["p"], lambda _: F.lit(0.0))
    return buckets.select(*_FLOW, "_bucket", scores.alias("scores"), F.aggregate(scores, nothing, _added).alias("sums"))


def flow_verdicts(
    clean: DataFrame, model_scores: DataFrame, model_classes: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS
) -> DataFrame:
    """Per model and flow with a score: the verdict over all scores, its mean probability, and after how
    many scores it no longer changed. The lowest class wins a tie."""
    buckets = scores_in_flows(clean, model_scores, bucket_ns)
    sums = buckets.select(*_FLOW, "_bucket", F.size("scores").alias("n"), F.posexplode("sums").alias("class", "sum"))
    by_class = Window.partitionBy(*_FLOW, "class")
    earlier = by_class.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        *_FLOW,
        "_bucket",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.struct(
            "class",
            F.coalesce(F.sum("sum").over(earlier), F.lit(0.0)).alias("start"),
            F.sum("sum").over(by_class).alias("total"),
        ).alias("_c"),
    )
    carried = carried.groupBy(*_FLOW, "_bucket").agg(
        F.first("before").alias("before"), F.sort_array(F.collect_list("_c")).alias("_c")
    )
    carried = carried.withColumn("totals", F.transform("_c", lambda c: c["total"]))
    carried = carried.withColumn("predicted_class", _winner(F.col("totals")))

    def step(state: Column, p: Column) -> Column:
        # The new sums are named once; the expression would otherwise be worked out for each use.
        return F.transform(
            F.array(_added(state["sums"], p)),
            lambda now: F.struct(
                now.alias("sums"),
                (state["n"] + 1).alias("n"),
                F.when(_winner(now) == F.col("predicted_class"), state["open"]).otherwise(state["n"] + 1).alias("open"),
            ),
        )[0]

    start = F.struct(
        F.transform("_c", lambda c: c["start"]).alias("sums"), F.col("before").alias("n"), F.lit(0).cast("long").alias("open")
    )
    walked = buckets.join(carried, [*_FLOW, "_bucket"]).select(
        *_FLOW,
        "predicted_class",
        F.size("scores").alias("n"),
        F.element_at("totals", F.col("predicted_class") + 1).alias("total"),
        F.aggregate("scores", start, step, lambda state: state["open"]).alias("open"),
    )
    flows = walked.groupBy(*_FLOW, "predicted_class").agg(
        F.sum("n").alias("scored_packets"), F.first("total").alias("total"), (F.max("open") + 1).alias("packets_needed")
    )
    apps = class_dictionary(model_classes).select(
        "model_id", F.col("class_index").alias("predicted_class"), F.col("app").alias("predicted_app")
    )
    return flows.join(broadcast_if_small(apps), ["model_id", "predicted_class"], "left").select(
        *_FLOW,
        "scored_packets",
        "predicted_class",
        "predicted_app",
        (F.col("total") / F.col("scored_packets")).alias("confidence"),
        "packets_needed",
    )
