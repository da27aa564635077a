"""Full refresh pipeline: CSV files to Bronze, Silver, Gold, models, chart data and exports."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.ml.scaling import EmptyTrainingSetError
from txnrisk.plans.bronze import load_bronze
from txnrisk.plans.gold import KPI_TABLES, build_gold
from txnrisk.plans.models import MODEL_TABLES, build_models
from txnrisk.plans.reports import export_reports, publish_charts
from txnrisk.plans.silver import build_silver
from txnrisk.settings import (
    DEFAULT_RULES,
    DEFAULT_TRAINING,
    FeatureRules,
    TrainingSettings,
)
from txnrisk.sources.lake import BRONZE, QUARANTINE, SILVER, Lake, gold
from txnrisk.sources.landing import LandedFiles

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "models", "charts", "exports")

# Input and output tables for each stage. Charts and exports are cheap, so they always rerun.
_STAGE_TABLES = {
    "bronze": ([], [QUARANTINE, BRONZE]),
    "silver": ([BRONZE], [SILVER]),
    "gold": ([SILVER], [gold(name) for name in KPI_TABLES]),
    "models": ([SILVER], MODEL_TABLES),
}

# State file recording the table versions that the last refresh was due to replace.
_REFRESH_REQUEST_PATH = "state/last_refresh"


def refresh(
    spark: SparkSession,
    source: str | DataFrame | None,
    root: str,
    *,
    stages: Sequence[str] = STAGES,
    resume: bool = False,
    rules: FeatureRules = DEFAULT_RULES,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> Lake:
    """Rebuild the lake at ``root`` from CSV files, given as a path or a DataFrame of raw lines.

    Each stage reads only the persisted upstream layer, so any subset of ``stages`` can run, and
    only Bronze needs ``source``. With ``resume``, stages completed by the last refresh are skipped
    unless their inputs have changed. ``rules`` are stored in the Silver metadata, where downstream
    stages read them.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    lake = Lake(spark, root)
    jobs = {
        "bronze": lambda: load_bronze(lake, _read_landed_files(spark, source)),
        "silver": lambda: _build_silver(lake, rules),
        "gold": lambda: build_gold(lake),
        "models": lambda: _build_models_if_possible(lake, settings),
        "charts": lambda: publish_charts(lake),
        "exports": lambda: export_reports(lake),
    }
    if not (resume and lake.files.exists(lake.path(_REFRESH_REQUEST_PATH))):
        outputs = [
            table
            for stage in stages
            if stage in _STAGE_TABLES
            for table in _STAGE_TABLES[stage][1]
        ]
        lake.files.publish_text(
            lake.path(_REFRESH_REQUEST_PATH), json.dumps(lake.versions(*outputs))
        )

    for stage in sorted(set(stages), key=STAGES.index):
        if resume and _is_stage_up_to_date(lake, stage):
            log.info("stage %s is finished already", stage)
        else:
            log.info("running stage %s", stage)
            jobs[stage]()
    return lake


def _is_stage_up_to_date(lake: Lake, stage: str) -> bool:
    """Return whether a stage has completed on its current inputs since it was last requested."""
    if stage not in _STAGE_TABLES:
        return False
    inputs, outputs = _STAGE_TABLES[stage]
    stale_versions = json.loads(lake.files.read_text(lake.path(_REFRESH_REQUEST_PATH)))
    return all(
        version not in (None, stale_versions.get(table))
        and lake.sources(table) == lake.versions(*inputs)
        for table, version in lake.versions(*outputs).items()
    )


def _build_silver(lake: Lake, rules: FeatureRules) -> None:
    sources = lake.versions(BRONZE)
    build_silver(lake, lake.read(BRONZE), rules, sources=sources)


def _read_landed_files(
    spark: SparkSession, source: str | DataFrame | None
) -> LandedFiles:
    if source is None:
        raise ValueError("Bronze has to be loaded, but no CSV files were given")
    if isinstance(source, DataFrame):
        return LandedFiles.from_lines(source)
    return LandedFiles.from_path(spark, str(source))


def _build_models_if_possible(lake: Lake, settings: TrainingSettings) -> None:
    """Build the models, or warn if the training set is empty so that KPIs are still exported."""
    try:
        build_models(lake, settings)
    except EmptyTrainingSetError as exc:
        log.warning("any earlier model tables are stale, and are not exported: %s", exc)
