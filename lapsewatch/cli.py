"""Command-line interface with one subcommand per job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from lapsewatch.command_line import build_parser, run_command
from lapsewatch.functions.dates import resolve_as_of
from lapsewatch.models.boosting import GradientBoosting
from lapsewatch.models.calibration import recalibrate_scores
from lapsewatch.models.concurrency import CONCURRENT_FITS
from lapsewatch.models.store import promote
from lapsewatch.models.tuning import BoostedSearchSpace, ForestSearchSpace
from lapsewatch.operators.features import build_training_examples
from lapsewatch.operators.quality import profile_table
from lapsewatch.plans import (
    backfill,
    ingest,
    merges,
    outcomes,
    release,
    scoring,
    tables,
    training,
)
from lapsewatch.plans.workflow import ChurnWorkflow
from lapsewatch.policy import SEED
from lapsewatch.queries.catalogue import discover_queries
from lapsewatch.schema import (
    BOOKINGS_SCHEMA,
    CSV_LINES_SCHEMA,
    SCORE_HISTORY_SCHEMA,
    to_ddl,
)
from lapsewatch.sources.booking_files import read_lines
from lapsewatch.sources.documents import read_documents
from lapsewatch.sources.inputs import load_ordered_table, load_table
from lapsewatch.sources.tables import export_table
from lapsewatch.streaming import bookings as booking_streams
from lapsewatch.streaming import customers as customer_streams
from lapsewatch.streaming.metrics import update_run_metrics

_OPTIONS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the moment taken as now, without a zone",
    },
    "seed": {"type": int, "help": "seed of all random draws"},
    "format": {
        "choices": ["parquet", "orc", "json", "csv"],
        "help": "format of the output",
    },
    "output": {
        "help": "export the result to this folder instead of showing its first rows"
    },
    "only_new": {
        "action": "store_true",
        "help": "skip files whose names were loaded before",
    },
    "trials": {"type": int, "help": "number of trials in the parameter search"},
    "time_limit": {"type": float, "help": "seconds after which no trial is begun"},
    "concurrent_fits": {
        "type": int,
        "help": "models that a search fits at the same time",
    },
    "first_month": {
        "type": date.fromisoformat,
        "help": "a day in the first month, as yyyy-mm-dd",
    },
    "last_month": {
        "type": date.fromisoformat,
        "help": "a day in the last month, as yyyy-mm-dd",
    },
}


def _read_inputs(spark, *paths):
    return [load_ordered_table(spark, path) for path in paths]


def _read_stream(spark, folder, schema=BOOKINGS_SCHEMA):
    return spark.readStream.schema(to_ddl(schema)).parquet(folder)


def _export_or_show(df, output, format="parquet"):
    if output:
        export_table(df, output, format)
    else:
        df.show(truncate=False)


def ingest_files(spark, source, destination, *, only_new=False, format="parquet"):
    """Append booking CSV files to a collection, quarantining malformed lines."""
    collection = ingest.ingest_csv(spark, source, destination, only_new, format)
    ingest.build_file_report(collection).orderBy("file_name").show(truncate=False)


def load_documents(spark, documents, destination):
    """Parse customer JSON documents into a typed table, quarantining invalid records."""
    ingest.load_customer_documents(read_documents(spark, documents), destination)


def profile(spark, table):
    """Show each column's data type and value count."""
    df = load_table(spark, table)
    profile_table(df).show(len(df.columns), truncate=False)


def validate(spark, bookings, customers, destination, *, as_of=None):
    """Quarantine bookings that would distort customer features."""
    inputs = _read_inputs(spark, bookings, customers)
    ingest.validate_bookings(*inputs, destination, resolve_as_of(as_of)).show(
        truncate=False
    )


def export(spark, table, destination, *, format="csv"):
    """Export a table, overwriting any previous export."""
    export_table(load_table(spark, table), destination, format)


def merge_bookings(spark, bookings, table):
    """Upsert bookings into a table with one current row per booking."""
    merges.merge_bookings(spark, [load_table(spark, bookings)], table)


def merge_documents(spark, customers, documents, table):
    """Merge a table of numbered documents into a table initialized from the given customers."""
    documents_df = load_table(spark, documents)
    merges.merge_customer_documents(
        load_ordered_table(spark, customers), documents_df, table
    )


def merge_scores(spark, score_log, table):
    """Upsert scoring runs into a table with the current score for each customer."""
    merges.merge_scores(spark, [load_table(spark, score_log)], table)


def label(
    spark, profiles, bookings, destination, *, as_of=None, seed=SEED, format="parquet"
):
    """Build and export the labelled customer table."""
    inputs = _read_inputs(spark, profiles, bookings)
    tables.build_labelled_table(
        *inputs, destination, resolve_as_of(as_of), seed, format
    )


def features(spark, customers, bookings, destination, *, as_of=None):
    """Build the 25 model features for every customer with bookings."""
    inputs = _read_inputs(spark, customers, bookings)
    tables.build_feature_table(*inputs, destination, resolve_as_of(as_of))


def refresh_features(spark, customers, bookings, table, *, as_of=None, output=None):
    """Update stored booking features for customers with new bookings since the last refresh."""
    tables.refresh_feature_table(
        *_read_inputs(spark, customers, bookings), table, resolve_as_of(as_of)
    )
    _export_or_show(tables.read_refreshed_features(spark, table), output)


def backfill_snapshots(
    spark, customers, bookings, table, *, first_month, last_month, as_of=None
):
    """Backfill month-start snapshots of each customer's booking features and later outcomes."""
    inputs = _read_inputs(spark, customers, bookings)
    backfill.backfill_snapshots(
        *inputs, table, first_month, last_month, resolve_as_of(as_of)
    )


def train_boosted(
    spark,
    customers,
    bookings,
    model,
    *,
    as_of=None,
    seed=SEED,
    trials=BoostedSearchSpace.trials,
    time_limit=BoostedSearchSpace.time_limit,
    concurrent_fits=CONCURRENT_FITS,
):
    """Tune, train, evaluate and save the boosted classifier."""
    examples_df = build_training_examples(
        *_read_inputs(spark, customers, bookings), resolve_as_of(as_of)
    )
    search_space = BoostedSearchSpace(
        trials, time_limit, concurrent_fits=concurrent_fits
    )
    training.train_boosted(examples_df, model, search_space, seed)


def train_stacked(
    spark,
    customers,
    bookings,
    model,
    *,
    as_of=None,
    seed=SEED,
    trials=ForestSearchSpace.trials,
    time_limit=ForestSearchSpace.time_limit,
    concurrent_fits=CONCURRENT_FITS,
):
    """Tune, train, evaluate and save the stacked classifier; --trials 0 uses the default forest."""
    examples_df = build_training_examples(
        *_read_inputs(spark, customers, bookings), resolve_as_of(as_of)
    )
    search_space = (
        ForestSearchSpace(trials, time_limit, concurrent_fits=concurrent_fits)
        if trials
        else None
    )
    training.train_stacked(examples_df, model, search_space, seed=seed)


def retrain(spark, customers, documents, bookings, model, *, as_of=None, seed=SEED):
    """Retrain with newer customer documents and promote the model only if it performs better."""
    customers_df, bookings_df = _read_inputs(spark, customers, bookings)
    inputs = customers_df, load_table(spark, documents), bookings_df
    release.retrain_and_promote(
        *inputs, model, resolve_as_of(as_of), GradientBoosting(seed=seed), seed
    )


def promote_version(spark, model, version):
    """Promote a saved model version to serving, for example to roll back."""
    promote(spark, model, int(version))


def export_model(spark, model, destination):
    """Export the serving model to a directory that any Spark application can load directly."""
    release.export_model(spark, model, destination)


def score(spark, model, customers, bookings, destination, *, as_of=None):
    """Compute a churn probability and prediction for every customer with bookings."""
    inputs = _read_inputs(spark, customers, bookings)
    scoring.score_customers(model, *inputs, destination, resolve_as_of(as_of))


def explain(
    spark, model, customers, bookings, destination, *, as_of=None, format="parquet"
):
    """List the features that most increase the score of each customer predicted to churn."""
    inputs = _read_inputs(spark, customers, bookings)
    explanations_df = scoring.explain_customers(model, *inputs, resolve_as_of(as_of))
    export_table(explanations_df, destination, format)


def resolve_outcomes(spark, score_log, bookings, table, *, as_of=None):
    """Derive the actual outcome of each logged score from subsequent bookings."""
    inputs = load_table(spark, score_log), *_read_inputs(spark, bookings)
    outcomes.refresh_outcomes(*inputs, table, resolve_as_of(as_of))


def recalibrate(spark, score_log, *, output=None, format="parquet"):
    """Recalibrate each model's latest probabilities using the outcomes of its earlier runs."""
    _export_or_show(recalibrate_scores(load_table(spark, score_log)), output, format)


def workflow(spark, source, bookings, profiles, folder, *, as_of, seed=SEED, trials=0):
    """Run or resume the end-to-end pipeline, from file ingestion to scoring."""
    inputs = read_lines(spark, source), *_read_inputs(spark, bookings, profiles)
    search_space = ForestSearchSpace(trials) if trials else None
    ChurnWorkflow(
        *inputs, folder, resolve_as_of(as_of), seed, forest_search=search_space
    ).run()


def stream_ingest(spark, lines, table):
    """Ingest new CSV lines from a Parquet directory with exactly-once semantics."""
    booking_streams.ingest_lines(_read_stream(spark, lines, CSV_LINES_SCHEMA), table)


def stream_daily_counts(spark, bookings, table):
    """Update the daily status counts with new bookings."""
    booking_streams.update_daily_status_counts(_read_stream(spark, bookings), table)


def stream_spells(spark, bookings, table, *, as_of=None):
    """Sessionize new bookings into activity spells and show the spell count per state."""
    bookings_stream = _read_stream(spark, bookings)
    spells_df = booking_streams.sessionize_bookings(
        bookings_stream, table, resolve_as_of(as_of)
    )
    spells_df.groupBy("spell_state").count().show()


def stream_totals(spark, bookings, customers, table):
    """Incrementally update each customer's booking counts, dates and spend."""
    customer_streams.customer_totals(
        _read_stream(spark, bookings), *_read_inputs(spark, customers), table
    )


def stream_trends(spark, bookings, customers, table):
    """Incrementally update each customer's spend, frequency and downgrade trends."""
    customer_streams.trend_features(
        _read_stream(spark, bookings), *_read_inputs(spark, customers), table
    )


def stream_scores(spark, bookings, customers, model, table, *, as_of=None):
    """Rescore customers with new bookings."""
    inputs = _read_stream(spark, bookings), *_read_inputs(spark, customers)
    customer_streams.rescore_customers(*inputs, model, table, resolve_as_of(as_of))


def stream_metrics(spark, score_log, table):
    """Incrementally update each scoring run's confusion matrix and F1 score."""
    update_run_metrics(_read_stream(spark, score_log, SCORE_HISTORY_SCHEMA), table)


def list_queries(_):
    """List the built-in queries and their descriptions."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def query(spark, name, data_dir, *, output=None, format="parquet"):
    """Run a built-in query against a data directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query '{name}'; see list-queries")
    _export_or_show(queries[name](spark, data_dir), output, format)


_COMMANDS = (
    ingest_files,
    load_documents,
    profile,
    validate,
    export,
    merge_bookings,
    merge_documents,
    merge_scores,
    label,
    features,
    refresh_features,
    backfill_snapshots,
    train_boosted,
    train_stacked,
    retrain,
    promote_version,
    export_model,
    score,
    explain,
    resolve_outcomes,
    recalibrate,
    workflow,
    stream_ingest,
    stream_daily_counts,
    stream_spells,
    stream_totals,
    stream_trends,
    stream_scores,
    stream_metrics,
    list_queries,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser(
        "lapsewatch", "Customer-churn jobs on Spark.", _COMMANDS, _OPTIONS
    )
    run_command(parser, argv)
