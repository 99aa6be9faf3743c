"""Warehouse directory layout.

<root>/zones/standardized/<kind>/<table>    feeds
<root>/zones/curated/<kind>/<table>         production star schema
<root>/zones/quality/derived/check_log      data quality check results
<root>/repos/<repo>/<branch>/<kind>/<table> isolated copy of the star schema
<root>/served/<zone>/<kind>/<table>         plain Parquet copies for external tools
<root>/suites/<branch>/                     expectation suites, as JSON files
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starkeep.errors import InvalidName
from starkeep.sources.files import Folder
from starkeep.sources.namespace import Namespace, path_segment

STANDARDIZED = "standardized"
CURATED = "curated"
QUALITY = "quality"

# Case-insensitive sentinel that a scheduler passes for an unspecified repo or branch.
UNSET = "None"


def is_set(name: str | None) -> bool:
    """Return whether a repo or branch parameter is neither empty nor `UNSET`."""
    return bool(name) and name.lower() != UNSET.lower()


class Warehouse:
    """Resolves zones, branches and suite folders under a root path.

    `plain_format` is the Spark format of data that external systems write to a table's path.
    """

    def __init__(
        self, spark: SparkSession, root: str, plain_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).absolute_path()
        self._plain_format = plain_format

    @property
    def standardized(self) -> Namespace:
        """The source zone for all feeds, including in branch runs."""
        return self.zone(STANDARDIZED)

    @property
    def curated(self) -> Namespace:
        """The zone that holds the production star schema."""
        return self.zone(CURATED)

    def zone(self, name: str) -> Namespace:
        """Return the namespace for the named zone."""
        return self._namespace(f"zones/{path_segment(name)}")

    def branch(self, repo: str | None, branch: str | None) -> Namespace:
        """Return the namespace for a branch of a repo."""
        if not (is_set(repo) and is_set(branch)):
            raise InvalidName(
                f"Both a repo and a branch are needed, not {repo!r} and {branch!r}"
            )
        return self._namespace(f"repos/{path_segment(repo)}/{path_segment(branch)}")

    def target(self, repo: str | None = UNSET, branch: str | None = UNSET) -> Namespace:
        """Return a job's output namespace: the branch if `repo` is set, else the curated zone."""
        return self.branch(repo, branch) if is_set(repo) else self.curated

    def served_path(self, zone: str, kind: str, name: str) -> str:
        """Return the stable path from which external tools read a served table."""
        return "/".join([self.root, "served", *map(path_segment, (zone, kind, name))])

    def suite_folder(self, branch: str) -> Folder:
        """Return a branch's suite folder, shared across repos by branches of the same name."""
        return Folder(self.spark, f"{self.root}/suites/{path_segment(branch)}")

    def _namespace(self, path: str) -> Namespace:
        return Namespace(self.spark, f"{self.root}/{path}", self._plain_format)
