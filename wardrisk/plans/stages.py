"""Persisted pipeline stages that let an interrupted study run resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from wardrisk.operators.cohort import select_index_stays
from wardrisk.operators.feature_table import build_feature_table
from wardrisk.operators.outcome import add_baseline, add_label
from wardrisk.operators.reshape import union_results
from wardrisk.sources.stored import StoredTable
from wardrisk.sources.tables import DataFolder
from wardrisk.studies.definition import Study
from wardrisk.studies.pancreatitis import STUDY
from wardrisk.workspace import output_folder


class StudyRun:
    """Builds the 'cohort', 'labels' and 'features' stages of a study and persists them under an output folder.

    Requesting a stage first resolves its upstream stages. A persisted stage is reused if it is complete and was
    built from the same study definition, input files and upstream stage; otherwise it is rebuilt. ``reused``
    records whether each stage was reused. Each stage is also registered as a temporary view named
    ``<study>_<stage>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        study: Study = STUDY,
    ) -> None:
        self.tables = DataFolder(spark, data_dir)
        self.output = output_folder(spark, output_dir)
        self.study = study
        self.reused: dict[str, bool] = {}
        self._settled: dict[str, DataFrame] = {}

    def cohort(self) -> DataFrame:
        """Return each patient's index stay with its baseline value."""
        return self.stage(
            "cohort",
            lambda: add_baseline(
                select_index_stays(self.tables, self.study),
                self.tables["labevents"],
                self.study.outcome,
            ),
            inputs=["diagnoses_icd", "icustays", "patients", "labevents"],
        )

    def labels(self) -> DataFrame:
        """Return the cohort with its outcome label."""
        cohort_df = self.cohort()
        rule = self.study.outcome
        return self.stage(
            "labels",
            lambda: add_label(cohort_df, self.tables["labevents"], rule),
            after="cohort",
        )

    def features(self) -> DataFrame:
        """Return the labelled cohort with attributes, measurements and comorbidities."""
        labels_df = self.labels()
        return self.stage(
            "features",
            lambda: build_feature_table(labels_df, self.tables, self.study),
            inputs=[
                "admissions",
                *sorted(
                    {measurement.source for measurement in self.study.measurements}
                ),
            ],
            after="labels",
        )

    def stage(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        inputs: Sequence[str] = (),
        after: str | None = None,
    ) -> DataFrame:
        """Return a persisted stage, building it with ``build_fn`` if it is missing or stale.

        ``after`` names the upstream stage. ``inputs`` lists the source tables that ``build_fn`` reads in addition to
        the upstream stage's inputs.
        """
        if name not in self._settled:
            lineage = {
                "study": self.study.fingerprint,
                "inputs": {
                    location.path: location.signature()
                    for location in map(self.tables.location, inputs)
                },
                "after": after and self.stored(after).current().folder.path,
            }
            table = self.stored(name)
            current_version = table.current()
            self.reused[name] = (
                current_version is not None
                and current_version.notes.get("origin") == lineage
            )
            self._settled[name] = (
                table.read()
                if self.reused[name]
                else table.write(build_fn(), origin=lineage)
            )
            self._settled[name].createOrReplaceTempView(f"`{self.study.name}_{name}`")
        return self._settled[name]

    def stored(self, name: str) -> StoredTable:
        return StoredTable(self.output / name)

    def drop(self, name: str) -> bool:
        """Drop a stage if it exists, forcing it and all downstream stages to be rebuilt. Returns whether it existed."""
        self._settled.clear()
        self.tables.spark.catalog.dropTempView(f"{self.study.name}_{name}")
        return self.stored(name).drop()

    def summary(self) -> DataFrame:
        """Build or reuse all three stages and return summary counts for each."""
        stages = {
            "cohort": self.cohort(),
            "labels": self.labels(),
            "features": self.features(),
        }
        label_col = self.study.outcome.label

        def summarize_stage(name: str, stage_df: DataFrame) -> DataFrame:
            positive_count = (
                count_if(col(label_col) == 1)
                if label_col in stage_df.columns
                else lit(None).cast("bigint")
            )
            return stage_df.agg(
                count("*").alias("n_rows"),
                lit(len(stage_df.columns)).alias("n_columns"),
                count_distinct("subject_id").alias("n_patients"),
                positive_count.alias("n_positive"),
                lit(self.reused[name]).alias("reused"),
            )

        return union_results(
            {
                name: summarize_stage(name, stage_df)
                for name, stage_df in stages.items()
            },
            "stage",
        )
