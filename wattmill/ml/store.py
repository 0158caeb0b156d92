"""Versioned model storage.

Each save creates a new version and writes a completion marker last. Loading picks the latest complete
version, so trees, defaults and flags are replaced atomically, even while a scoring job is reading::

    version=3/trees/          the MLlib model
    version=3/categories/     the category index of sites and uses
    version=3/defaults.csv    one row of feature medians, in feature order
    version=3/settings.json   label flags and training run metadata
    version=3/_COMPLETE
"""

import json
import re
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattmill.errors import ModelNotFoundError
from wattmill.ml.features import (
    FIXED_FEATURES,
    FeatureSpace,
    read_defaults,
    write_defaults,
)
from wattmill.ml.labels import LabelTransform
from wattmill.ml.model import EnergyModel
from wattmill.operators.encoding import CategoryIndex
from wattmill.session import run_concurrently
from wattmill.sources import filesystem

TREES = "trees"
CATEGORIES = "categories"
DEFAULTS = "defaults.csv"
SETTINGS = "settings.json"
MARKER = "_COMPLETE"


@dataclass(frozen=True)
class ModelStore:
    """Stores the versions of one model in a directory. Assumes a single writer."""

    spark: SparkSession
    folder: str

    def current_version(self) -> int | None:
        """Return the latest complete version, or None if there is none."""
        return max(self._versions(MARKER), default=None)

    def require_version(self) -> int:
        """Return the current version, raising ``ModelNotFoundError`` if there is none."""
        version = self.current_version()
        if version is None:
            raise ModelNotFoundError(
                f"There is no saved model in {self.folder}. Train one first."
            )
        return version

    def save(self, model: EnergyModel, **notes: Any) -> int:
        """Save ``model`` as the new current version and return the version number."""
        version = max(self._versions(), default=0) + 1
        settings = {
            "scale": asdict(model.scale),
            "row_count": model.features.row_count,
            "notes": notes,
        }
        run_concurrently(
            self.spark,
            lambda: model.trees.save(self._path(version, TREES)),
            lambda: model.features.index.table.write.parquet(
                self._path(version, CATEGORIES)
            ),
            lambda: write_defaults(
                model.features.defaults, self._path(version, DEFAULTS)
            ),
        )
        filesystem.write_text(
            self.spark, self._path(version, SETTINGS), json.dumps(settings)
        )
        filesystem.write_text(self.spark, self._path(version, MARKER))
        return version

    def load(self, version: int | None = None) -> EnergyModel:
        """Load the given model version, defaulting to the current one."""
        version = version or self.require_version()
        for artifact in (MARKER, TREES, CATEGORIES, DEFAULTS, SETTINGS):
            if not filesystem.exists(self.spark, self._path(version, artifact)):
                raise ModelNotFoundError(
                    f"The saved model lacks {self._path(version, artifact)}."
                )
        settings = self._settings(version)
        defaults_df = read_defaults(self.spark, self._path(version, DEFAULTS)).filter(
            col("feature").isin(*FIXED_FEATURES)
        )
        trees, categories_df, defaults = run_concurrently(
            self.spark,
            lambda: GBTRegressionModel.load(self._path(version, TREES)),
            lambda: self.spark.read.parquet(self._path(version, CATEGORIES)),
            defaults_df.collect,
        )
        if (
            len(defaults) != len(FIXED_FEATURES)
            or defaults[-1].feature_no != trees.numFeatures
        ):
            raise ModelNotFoundError(
                f"{self._path(version, DEFAULTS)} belongs to another model."
            )
        features = FeatureSpace(
            CategoryIndex(categories_df),
            dict(row[1:] for row in defaults),
            settings["row_count"],
        )
        return EnergyModel(trees, features, LabelTransform(**settings["scale"]))

    def nodes(self, version: int) -> DataFrame:
        """Read a version's tree nodes in MLlib's storage format, where ``id`` is the preorder index."""
        return self.spark.read.parquet(self._path(version, TREES, "data")).select(
            "treeID", "nodeData.*"
        )

    def notes(self, version: int) -> dict[str, Any]:
        """Return the training run metadata saved with a version."""
        return self._settings(version)["notes"]

    def _settings(self, version: int) -> dict[str, Any]:
        return json.loads(
            filesystem.read_text(self.spark, self._path(version, SETTINGS))
        )

    def _path(self, version: int | str, *parts: str) -> str:
        return filesystem.join(self.folder, f"version={version}", *parts)

    def _versions(self, *required_subpath: str) -> list[int]:
        paths = filesystem.glob(self.spark, self._path("[0-9]*", *required_subpath))
        return [int(re.findall(r"/version=(\d+)", path)[-1]) for path in paths]
