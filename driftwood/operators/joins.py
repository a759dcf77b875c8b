"""Joins of monitoring data: inputs with outputs, records with delayed labels, and rows paired by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.operators.ordering import row_positions


def join_logs(left: DataFrame, left_key: str, right: DataFrame, right_key: str, check_empty: bool = True
              ) -> DataFrame:
    """Inner equi-join; a key named the same on both sides appears once. A missing key or empty result fails."""
    if left_key not in left.columns:
        raise KeyError(f"left table has no column {left_key!r}")
    if right_key not in right.columns:
        raise KeyError(f"right table has no column {right_key!r}")
    if left_key == right_key:
        out = left.join(right, left_key, "inner")
    else:
        out = left.join(right, left[left_key] == right[right_key], "inner")
    if check_empty and out.limit(1).count() == 0:
        raise ValueError("the join of the two tables is empty")
    return out


def latest_labels(truth: DataFrame, key: str = "correlation_key", label: str = "actual_label",
                  at: str = "labelled_at", as_of: DataFrame | None = None) -> DataFrame:
    """The latest label per key: greatest ``at``, then the greatest label (NULL lowest); repeats count once.

    A partial aggregate (``max`` of a struct) keeps one candidate per key per task before the shuffle, so keys
    with many corrections cost no more than one row each.
    """
    best = F.max(F.struct(F.col(at).alias("at"), F.col(label).alias("label"))).alias("_best")
    return truth.groupBy(key).agg(best).select(key, F.col("_best.label").alias(label), F.col("_best.at").alias(at))


def labels_as_of(observations: DataFrame, truth: DataFrame, observed_at: str, key: str = "correlation_key",
                 label: str = "actual_label", at: str = "labelled_at") -> DataFrame:
    """As-of join: each observation gets the latest label known at ``observed_at`` for its key, else NULLs.

    Labels of a key are few, so an equi-join on the key followed by a per-observation maximum is exact and keeps
    the shuffle keyed by record, not by time.
    """
    cand = observations.select(key, observed_at).distinct().join(
        truth.select(key, label, at).dropDuplicates(), key).filter(F.col(at) <= F.col(observed_at))
    best = cand.groupBy(key, observed_at).agg(
        F.max(F.struct(F.col(at).alias("at"), F.col(label).alias("label"))).alias("_b"))
    return (observations.join(best, [key, observed_at], "left")
            .withColumn(label, F.col("_b.label")).withColumn(at, F.col("_b.at")).drop("_b"))


def features_as_of(observations: DataFrame, features: dict[str, DataFrame], delay: str = "0 seconds",
                   lookback: str | None = None) -> DataFrame:
    """Observations with one column per feature set: its value known ``delay`` before the observation.

    Both kinds of table have an ``entity`` and a time ``at``; feature sets also have a ``value`` and an ``id``, whose
    greatest wins among equal times (then the greatest value, NULL being smallest). With a ``lookback``, older values
    do not count. Observations without an entity or time keep NULLs.

    Rows meet in one window per entity and day, and each day starts from the last value of the days before, which
    comes from a table with one row per entity and day: a busy entity spreads over many tasks.
    """
    own = observations.withColumn("_row", F.struct(*observations.columns))
    timed = F.col("entity").isNotNull() & F.col("at").isNotNull()
    asked = own.filter(timed).select("entity", (F.col("at") - F.expr(f"INTERVAL {delay}")).alias("_at"), "_row")
    rows = asked
    for name, table in features.items():
        known = table.filter(timed).select("entity", F.col("at").alias("_at"), F.struct("at", "id", "value").alias(name))
        rows = rows.unionByName(known, allowMissingColumns=True)
    rows = rows.withColumn("_day", F.col("_at").cast("date"))
    days = rows.groupBy("entity", "_day").agg(*[F.max(n).alias(n) for n in features])
    before = Window.partitionBy("entity").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("entity", "_day", *[F.max(n).over(before).alias(f"_{n}") for n in features])
    today = Window.partitionBy("entity", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = rows.select("entity", "_day", "_at", "_row", *[F.max(n).over(today).alias(n) for n in features]).filter(
        F.col("_row").isNotNull()).join(carried, ["entity", "_day"])

    def value(name: str) -> Column:
        last = F.coalesce(name, f"_{name}")
        if lookback is None:
            return last["value"].alias(name)
        return F.when(last["at"] >= F.col("_at") - F.expr(f"INTERVAL {lookback}"), last["value"]).alias(name)

    untimed = own.filter(~timed).select("_row.*")
    return latest.select("_row.*", *[value(n) for n in features]).unionByName(untimed, allowMissingColumns=True)


def align_by_position(left: DataFrame, left_order: list[str], right: DataFrame, right_order: list[str]
                      ) -> DataFrame:
    """Pairs the i-th row of each side (0-based) by a full outer join on position; the shorter side pads NULLs."""
    lp = row_positions(left, left_order, name="position")
    rp = row_positions(right, right_order, name="position")
    return lp.join(rp, "position", "full_outer")


def nest_annotations(images: DataFrame, annotations: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per image with its annotations nested, boxes also scaled to ``[0, 1]`` by the image size.

    ``images``: ``(image_id, width, height, ...)``; ``annotations``: ``(image_id, category_id, x, y, w, h,
    caption, keypoints)`` in pixels; ``categories``: ``(category_id, name)``. Images without annotations keep an
    empty list.
    """
    named = annotations.join(categories.select("category_id", F.col("name").alias("category")), "category_id", "left")
    sized = named.join(images.select("image_id", "width", "height"), "image_id")
    ann = F.struct(
        "category_id", "category", "caption", "keypoints",
        F.array("x", "y", "w", "h").alias("bbox"),
        F.array((F.col("x") / F.col("width")), (F.col("y") / F.col("height")),
                ((F.col("x") + F.col("w")) / F.col("width")), ((F.col("y") + F.col("h")) / F.col("height")))
        .alias("bbox_normalized"))
    per_image = sized.groupBy("image_id").agg(F.collect_list(ann).alias("annotations"))
    return images.join(per_image, "image_id", "left").withColumn(
        "annotations", F.coalesce("annotations", F.array().cast(per_image.schema["annotations"].dataType)))


VOC_SCHEMA = ("filename string, size struct<width: int, height: int>, "
              "object array<struct<name: string, bndbox: struct<xmin: double, ymin: double, xmax: double, ymax: double>>>")


def xml_annotations(files: DataFrame) -> DataFrame:
    """One row per image from annotation files in Pascal VOC's XML, boxes scaled to ``[0, 1]`` by the image size.

    ``files``: (``path``, ``content``). Returns ``path``, ``image`` (the file named), ``width``, ``height`` and ``boxes``
    (``label``, ``x1``, ``y1``, ``x2``, ``y2``). An image without objects has no boxes; a file that is no such XML, or
    lacks the size, is an error when rows are read.
    """
    parsed = files.select("path", F.from_xml("content", VOC_SCHEMA, {"mode": "FAILFAST"}).alias("a"))
    width, height = F.col("a.size.width"), F.col("a.size.height")
    sized = F.when((width > 0) & (height > 0), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("no image size in "), F.col("path"))).cast("boolean"))
    boxes = F.transform(F.coalesce("a.object", F.array().cast(VOC_SCHEMA.rsplit("object ", 1)[1])), lambda o: F.struct(
        o["name"].alias("label"), (o.bndbox.xmin / width).alias("x1"), (o.bndbox.ymin / height).alias("y1"),
        (o.bndbox.xmax / width).alias("x2"), (o.bndbox.ymax / height).alias("y2")))
    return parsed.filter(sized).select("path", F.col("a.filename").alias("image"), width.alias("width"), height.alias("height"),
                                       boxes.alias("boxes"))
