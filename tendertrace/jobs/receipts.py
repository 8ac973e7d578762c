"""Resume an interrupted multi-stage job, rerunning only the stages that are missing or stale."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tendertrace.sources import files

STAGE_MANIFEST_DIR = "_stages"

# A stage's output DataFrame and its counts, keyed by names such as ``n_rows``.
CountedRows = tuple[DataFrame | None, dict[str, int]]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumableRun:
    """Runs a stage unless its manifest shows that it already completed with the same rules and files.

    The manifest is written last and fingerprints the inputs and outputs by size and modification time. It is
    therefore invalidated by a partially written, modified or missing output, a new input or a changed rule.
    """

    spark: SparkSession
    output_dir: str
    rules: str

    def stage(
        self,
        name: str,
        inputs: Sequence[str],
        outputs: Sequence[str],
        job: Callable[[], CountedRows],
    ) -> CountedRows:
        """Run ``job`` and return its DataFrame and counts, or None and the saved counts if the stage is up to date."""
        manifest_path = f"{self.output_dir}/{STAGE_MANIFEST_DIR}/{name}.json"
        outputs = [f"{self.output_dir}/{output}" for output in outputs]
        fingerprints = {
            "inputs": self._fingerprint(inputs),
            "outputs": self._fingerprint(outputs),
        }
        manifest, df = self._read_receipt(manifest_path), None
        if not fingerprints.items() <= manifest.items():
            df, counts = job()
            manifest = {**fingerprints, "outputs": self._fingerprint(outputs), **counts}
            files.write_text(self.spark, manifest_path, json.dumps(manifest, indent=2))
        counts = {
            key: count for key, count in manifest.items() if key not in fingerprints
        }
        summary = ", ".join(
            f"{count} {key.removeprefix('n_')}" for key, count in counts.items()
        )
        logger.info(
            "stage %s %s: %s", name, "already done" if df is None else "done", summary
        )
        return df, counts

    def _read_receipt(self, path: str) -> dict:
        try:
            return (
                json.loads(files.read_text(self.spark, path))
                if files.exists(self.spark, path)
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def _fingerprint(self, paths: Sequence[str]) -> str:
        digest = hashlib.sha256(self.rules.encode())
        for entry in (
            entry for path in paths for entry in files.list_entries(self.spark, path)
        ):
            signature = (
                self._fingerprint([entry.path])
                if entry.is_folder
                else (entry.size, entry.modified)
            )
            digest.update(repr((entry.path, signature)).encode())
        return digest.hexdigest()
