"""The study: input tables, parameters and memoized intermediate results.

Every operator of the analysis is a function of a :class:`Study`.  Each named
intermediate is built once per study, so a branch that reuses the cohort or
the landmark table shares one plan node (and, for identical sub-plans, one
shuffle through Spark's exchange reuse).

Intermediates that many later steps read (stay-to-encounter mapping, index
events, cohort, landmark days, located provider records) are cut from their
lineage.  When the session names a shared checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``) each is written
there once as a Parquet table and read back: later steps then read a small
table with known size instead of re-running the whole chain, and the result
survives the loss of executors.  (A reliable RDD ``checkpoint`` would compute
each plan twice, once for the action and once for the checkpoint file.)
Without a folder the intermediates are persisted to executor memory and disk,
which keeps their lineage for recovery.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ventwise.functions.support import NIV_DEVICES, OFF_SUPPORT_DEVICES
from ventwise.sources.tables import load_tables


@dataclass(frozen=True)
class StudyParams:
    """Tunable rules of the analysis, with the published defaults."""

    stitch_gap_h: float = 6.0            # link stays this close into one encounter
    ecmo_buffer_h: float = 0.0           # venoarterial ECMO at or before start + buffer excludes
    trach_window_h: float = 24.0         # tracheostomy within this window after start excludes
    no_intubation_terms: tuple[str, ...] = ("dni",)   # a code status that contains one of these excludes
    diagnosis_rule: str = "on_admission"  # excluding diagnoses: "on_admission", "primary" (and on admission) or "any"
    liberation_hold_h: float = 0.0       # a liberation scores only if observed for longer than this; 0 asks for nothing
    horizon_days: int = 28               # outcome window and number of landmark days
    min_age: int = 18
    min_initiations: int = 25            # volume floor for an eligible provider
    off_devices: tuple[str, ...] = OFF_SUPPORT_DEVICES
    niv_devices: tuple[str, ...] = NIV_DEVICES
    pf_max: float = 300.0                # oxygenation criterion for proning applicability
    peep_min: float = 5.0
    lpv_target_ml_per_kg: float = 8.0    # tidal volume per kg predicted body weight
    hypoglycemia_mgdl: float = 70.0
    po2_category: str = "po2_arterial"
    glucose_category: str = "glucose"
    height_category: str = "height_cm"
    prone_category: str = "prone"
    small_cell: int = 10                 # counts below this are flagged, never masked
    tz: str = "UTC"                      # site zone for calendar dates and years
    asof_bucket_h: float = 24.0          # time bucket of the balanced as-of join

    def __post_init__(self) -> None:
        if self.horizon_days < 1:
            raise ValueError("horizon_days must be at least 1")
        if self.diagnosis_rule not in ("on_admission", "primary", "any"):
            raise ValueError(f"unknown diagnosis_rule {self.diagnosis_rule!r}")


# Intermediates read by several later steps; each is computed once per study.
MATERIALIZED = frozenset({"encounter_map", "first_icu_ventilation", "adult_base_cohort", "exclusion_flags", "cohort_core", "records_in_window", "cohort", "initiating_provider", "daily_summary",
                          "landmark_days", "eligible_provider_records", "provider_locations", "provider_means",
                          "base_liberation", "ecmo_onset", "trach_onset", "dni", "diagnoses", "lung_protective_days"})


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster-wide folder the session names for checkpoints, if any."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None) or None


@dataclass
class Study:
    tables: dict[str, DataFrame]
    params: StudyParams = field(default_factory=StudyParams)
    # None: write reused intermediates to the shared folder when the session has one, else persist them;
    # True: require the shared folder; False: keep every plan lazy (small inputs and plan inspection only).
    checkpoint: bool | None = None
    _memo: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _run_dir: str | None = field(default=None, repr=False)
    _persisted: list[DataFrame] = field(default_factory=list, repr=False)

    @classmethod
    def from_directory(cls, spark: SparkSession, directory: str, file_type: str = "parquet",
                       params: StudyParams | None = None, validate: bool = True, **kw) -> "Study":
        params = params or StudyParams()
        tables = load_tables(spark, directory, file_type, params.tz, validate=validate)
        return cls(tables, params, **kw)

    def with_params(self, keep: Iterable[str] = (), **changes) -> "Study":
        """A study of the same tables under other rules; ``keep`` names built steps that the change leaves as they are.

        Kept steps belong to this study: release the new one first.
        """
        return Study(self.tables, replace(self.params, **changes), self.checkpoint, {k: self._memo[k] for k in keep if k in self._memo})

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def _materialize(self, name: str, df: DataFrame) -> DataFrame:
        if self.checkpoint is False:
            return df
        folder = shared_folder(self.spark)
        if folder is None:
            if self.checkpoint:
                raise RuntimeError("checkpoint=True needs spark.checkpoint.dir set to a shared folder")
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
            return df
        if self._run_dir is None:
            self._run_dir = f"{folder.rstrip('/')}/study-{uuid.uuid4().hex}"
        path = f"{self._run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            df = build()
            if name in MATERIALIZED:
                df = self._materialize(name, df)
            self._memo[name] = df
        return self._memo[name]

    def known(self, name: str) -> DataFrame | None:
        """A step that was built before, if it was."""
        return self._memo.get(name)

    @property
    def run_dir(self) -> str | None:
        """Folder holding this study's written intermediates (None until one is written)."""
        return self._run_dir

    def release(self) -> None:
        """Drop persisted intermediates and delete the folder of tables this study wrote.

        Only the study's own run folder is removed; DataFrames derived from it
        must not be used afterwards.
        """
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
        if self._run_dir is not None:
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(self._run_dir)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._run_dir = None
        self._memo.clear()
