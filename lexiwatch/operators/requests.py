"""Scoring requests: body validation and model-reply normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiwatch.functions import json_fields as J


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: a client retry repeats the whole row."""
    return requests.dropDuplicates(["request_id"])


def body_validation(body: F.Column):
    """``(reason, text)`` columns: reason null and the decoded text when valid.

    Valid: one JSON object whose member ``text`` is a JSON string (empty allowed).
    Reasons: malformed, not_object, missing_text, text_not_string.
    """
    v = J.parse_json(body)
    text_v = J.member(v, "text")
    reason = (F.when(v.isNull(), F.lit("malformed"))
              .when(~J.is_object(v), F.lit("not_object"))
              .when(text_v.isNull(), F.lit("missing_text"))
              .when(~J.is_string(text_v), F.lit("text_not_string")))
    text = F.when(reason.isNull(), J.as_string(text_v))
    return reason, text


def parse_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(request_id, service, valid, text, reason, *keep)`` for each distinct request.

    On a stream every row comes through, retries included: dropping them there needs a
    watermark, which would also drop late requests. Stream jobs recognise a retry by its id.
    """
    reason, text = body_validation(F.col("body"))
    unique = requests if requests.isStreaming else distinct_requests(requests)
    parsed = J.select_once(unique, "request_id", "service", *keep, reason.alias("reason"), text.alias("text"))
    return parsed.select("request_id", "service", F.col("reason").isNull().alias("valid"),
                         "text", "reason", *keep)


def normalize_replies(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label and probability extracted from replies of several JSON shapes.

    label: first non-null of label / prediction / class, first element of an
    array, strings as they are and other values as JSON text. probability:
    ``probability``; an object gives its ``spam`` member or else its largest
    numeric value; an array gives its first element; above 1 means a
    percentage; anything but a number is null. A missing label is inferred
    from the probability at 0.5 ('spam' / 'ham').
    """
    v, reply = F.col("__reply"), F.col("reply")
    label = F.lit(None).cast("string")
    for name in ("class", "prediction", "label"):  # the last one named wins
        said = J.non_null(J.member(v, name))
        text = F.when(J.is_array(said), J.json_text(J.non_null(J.first_element(said)), reply, f"$.{name}[0]")) \
            .otherwise(J.json_text(said, reply, f"$.{name}"))
        label = F.when(said.isNotNull(), text).otherwise(label)

    p = J.member(v, "probability")
    spam = J.member(p, "spam")
    numeric_values = F.filter(J.object_values(p), lambda x: J.is_number(x))
    from_object = F.when(spam.isNotNull(), F.when(J.is_number(spam), J.as_double(spam))).otherwise(
        F.array_max(F.transform(numeric_values, lambda x: J.as_double(x))))
    first = J.first_element(p)
    from_array = F.when(J.is_number(first), J.as_double(first))
    value = (F.when(J.is_object(p), from_object)
             .when(J.is_array(p), from_array)
             .when(J.is_number(p), J.as_double(p)))
    prob = F.when(value > 1, value / F.lit(100.0)).otherwise(value)

    parsed = J.select_once(distinct_requests(requests), "request_id", "service", "reply", *keep,
                           J.parse_json(reply).alias("__reply"))
    out = parsed.where(J.is_object(v)).select(
        "request_id", "service", label.alias("label"), prob.alias("probability"), *keep)
    inferred = F.when(F.col("probability") >= 0.5, F.lit("spam")).otherwise(F.lit("ham"))
    return out.withColumn("label", F.when(F.col("label").isNull() & F.col("probability").isNotNull(),
                                          inferred).otherwise(F.col("label")))
