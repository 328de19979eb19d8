"""Fuzz the CSV, timestamp and JSON parsers against the Python standard library."""

import csv
import json
import random
from datetime import datetime
from itertools import product

from pyspark.sql.functions import col, transform

from lapsewatch.functions.csv_text import field_text, split_fields
from lapsewatch.functions.dates import parse_timestamp
from lapsewatch.sources.documents import parse_documents
from lapsewatch.workspace import create_small_dataframe


def generate_mutations(text, alphabet, count):
    """Yield copies of the text with up to two characters inserted, replaced or removed."""
    rng = random.Random(0)
    for _ in range(count):
        mutated = text
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", *alphabet])
                + mutated[pos + rng.randrange(2) :]
            )
        yield mutated


def evaluate_expression(spark, texts, expression):
    df = create_small_dataframe(spark, enumerate(texts), "seq long, text string")
    return df.orderBy("seq").select(expression(col("text"))).toArrow()[0].to_pylist()


def reference_parse_csv(line):
    """Return the parsed fields, or None if no valid quoting of them reproduces the line exactly."""
    fields = next(csv.reader([line]))
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set('",') else [field]),
        ]
        for field in fields
    ]
    is_well_formed = line in map(",".join, product(*quoting_variants))
    return [field or None for field in fields] if is_well_formed else None


def test_csv_parsing_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('",\\ ', repeat=length)
    ]
    actual = evaluate_expression(
        spark, lines, lambda line: transform(split_fields(line), field_text)
    )
    assert actual == [reference_parse_csv(line) for line in lines]


def reference_parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    is_canonical = len(text) in (10, 19) and str(timestamp) in (
        text,
        f"{text} 00:00:00",
    )
    return timestamp if is_canonical else None


def test_timestamp_parsing_matches_reference_on_fuzzed_input(spark):
    valid_texts = ("2024-02-29", "0001-12-31 23:59:59")
    texts = [
        mutated
        for text in valid_texts
        for mutated in generate_mutations(text, "01269-: TZ.+\n", 5000)
    ]
    assert evaluate_expression(spark, texts, parse_timestamp) == [
        reference_parse_timestamp(text) for text in texts
    ]


def reference_parse_json(body, field_types):
    try:
        document = json.loads(body)
    except ValueError:
        document = {}
    document = document if isinstance(document, dict) else {}
    return [
        document[key] if type(document.get(key)) in allowed_types else None
        for key, allowed_types in field_types
    ]


def test_json_parsing_matches_reference_on_fuzzed_input(spark):
    valid_json = '{"user_id": 10, "feedback_score": 2.5, "subscription_status": "a", "x": [{"y": null}]}'
    field_types = {
        "user_id": [int],
        "feedback_score": [int, float],
        "subscription_status": [str],
    }
    bodies = list(generate_mutations(valid_json, "0e.-+\"'\\,:{}[] \n/", 10_000))
    parsed_df = parse_documents(
        create_small_dataframe(spark, enumerate(bodies), "seq long, body string")
    )
    actual = [
        list(row) for row in parsed_df.orderBy("seq").select(*field_types).collect()
    ]
    assert actual == [
        reference_parse_json(body, field_types.items()) for body in bodies
    ]
