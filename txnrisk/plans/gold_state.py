"""Persisted state for the Gold KPI tables: a summary of all payments and the largest frauds.

Generations alternate between two storage paths. State metadata is stored in the summary's commit
marker, so an update is atomic wherever the job is interrupted.
"""

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from txnrisk.settings import DEFAULT_RULES, FeatureRules
from txnrisk.sources.lake import Lake


@dataclass(frozen=True)
class GoldState:
    """One generation of the Gold state. Generation 0 is the empty state before Gold is built."""

    generation: int = 0
    rules: FeatureRules = DEFAULT_RULES
    # Names of the batches applied since the last full build.
    batches: list[str] = field(default_factory=list)
    # Table that tracks the applied loads, if the payments carried load metadata.
    loads: str | None = None
    unique_txn_id: bool = False

    @classmethod
    def read(cls, lake: Lake) -> "GoldState":
        """Return the latest committed generation."""
        candidates = (
            lake.notes(cls(generation).table("summary")) for generation in (0, 1)
        )
        metadata = max(candidates, key=lambda candidate: candidate.get("generation", 0))
        return cls(
            **{**metadata, "rules": FeatureRules.from_json(metadata.get("rules", {}))}
        )

    def table(self, name: str) -> str:
        """Return the lake-relative path of one of this generation's state tables."""
        return f"state/gold/{self.generation % 2}/{name}"

    def write(self, lake: Lake, summary: DataFrame, top_frauds: DataFrame) -> None:
        """Write the state tables and commit this generation as the latest."""
        lake.write(self.table("top_frauds"), top_frauds)
        lake.write(self.table("summary"), summary, notes=asdict(self))
