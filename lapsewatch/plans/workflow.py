"""Resumable end-to-end pipeline from raw booking files to churn scores."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewatch.models.stacking import Stack
from lapsewatch.models.tuning import ForestSearchSpace
from lapsewatch.operators.customers import attach_labels, with_parsed_timestamps
from lapsewatch.plans.ingest import append_new_files
from lapsewatch.plans.scoring import score_features
from lapsewatch.plans.tables import build_feature_table, build_labelled_table
from lapsewatch.plans.training import train_stacked
from lapsewatch.policy import SEED
from lapsewatch.schema import KEY_COL, LABEL_COL
from lapsewatch.sources import files
from lapsewatch.sources.booking_files import BookingCollection
from lapsewatch.sources.tables import export_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChurnWorkflow:
    """Ingest, label, build features, train and score, writing each stage's output under ``folder``.

    Each stage reads the stored output of upstream stages and writes a completion marker, so a
    rerun resumes from the first incomplete stage.
    """

    lines: DataFrame
    bookings: DataFrame
    profiles: DataFrame
    folder: str
    as_of: datetime
    seed: int = SEED
    stack: Stack = Stack()
    forest_search: ForestSearchSpace | None = None

    def run(self) -> DataFrame:
        """Run any incomplete stages and return each scored customer's summary, label and score."""
        settings = {"as_of": self.as_of.isoformat(), "seed": self.seed}
        stages = {
            "copy": self._copy_bookings,
            "ingest": self._ingest,
            "label": self._label,
            "features": self._build_features,
            "train": self._train,
            "score": self._score,
        }
        for stage_name, run_stage in stages.items():
            marker_path = self._path(f"_finished/{stage_name}.json")
            saved_settings = files.read_metadata(self._spark, marker_path)
            if saved_settings is None:
                logger.info("running stage '%s'", stage_name)
                run_stage()
                files.write_note(self._spark, marker_path, settings)
            elif saved_settings != settings:
                raise ValueError(
                    f"{self.folder} was begun with other settings: {saved_settings}"
                )
        summary_cols = [
            KEY_COL,
            "total_bookings",
            "total_spend",
            "days_since_last_booking",
            LABEL_COL,
        ]
        return (
            self._examples().select(*summary_cols).join(self._stored("scores"), KEY_COL)
        )

    @property
    def _spark(self) -> SparkSession:
        return self.bookings.sparkSession

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _stored(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._path(name))

    def _delivered(self) -> BookingCollection:
        return BookingCollection(self._spark, self._path("bookings/delivered"))

    def _all_bookings(self) -> DataFrame:
        existing_df = self._stored("bookings/earlier")
        ingested_df = self._delivered().documents()
        return with_parsed_timestamps(existing_df).unionByName(
            with_parsed_timestamps(ingested_df), allowMissingColumns=True
        )

    def _customers(self) -> DataFrame:
        """Read the labelled table. Customer IDs are unique in it, so they can serve as ``seq``."""
        return self._stored("labelled").withColumn("seq", col(KEY_COL))

    def _examples(self) -> DataFrame:
        return attach_labels(self._stored("features"), self._customers())

    def _copy_bookings(self) -> None:
        export_table(self.bookings, self._path("bookings/earlier"))

    def _ingest(self) -> None:
        (last_seq,) = self._stored("bookings/earlier").agg(F.max("seq")).first()
        append_new_files(self.lines, self._delivered(), after_seq=last_seq or 0)

    def _label(self) -> None:
        bookings = self._all_bookings()
        output_path = self._path("labelled")
        build_labelled_table(
            self.profiles, bookings, output_path, self.as_of, self.seed
        )

    def _build_features(self) -> None:
        output_path = self._path("features")
        build_feature_table(
            self._customers(), self._all_bookings(), output_path, self.as_of
        )

    def _train(self) -> None:
        model_dir = self._path("model")
        train_stacked(
            self._examples(), model_dir, self.forest_search, self.stack, self.seed
        )

    def _score(self) -> None:
        score_features(
            self._path("model"), self._stored("features"), self._path("scores")
        )
