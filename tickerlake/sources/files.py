"""Lightweight metadata operations on any file system accessible to the Spark session."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> str:
        """Create the folder if needed and return its fully qualified path, including the file system scheme."""
        self._fs.mkdirs(self._at(""))
        return self._fs.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI in the form PyArrow expects."""
        return re.sub(
            r"^s3a:",
            "s3:",
            self._fs.makeQualified(self._at("")).toUri().toASCIIString(),
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entries of a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = [
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        ]
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str = "") -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = generate_temp_name()
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary file or folder to `name`, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(
                f"Can't create {self.path}/{name}; is another writer running?"
            )

    def check_replaceable(self) -> None:
        """Raise if the folder contains anything but Spark output, to avoid overwriting a mistyped path."""
        if unexpected := [
            name for name in self.names() if not name.startswith("part-")
        ]:
            raise FileExistsError(
                f"{self.path} holds {unexpected[0]}, which no earlier run of this job wrote"
            )

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)


def get_listing_stats(scan: DataFrame) -> tuple[int, int]:
    """Return a scan's total input bytes and the number of empty files it skips, using Spark's cached file listing."""
    listing = (
        scan._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .selectedPartitions()
    )
    return (
        listing.totalFileSize(),
        len(scan._jdf.inputFiles()) - listing.totalNumberOfFiles(),
    )


def generate_temp_name() -> str:
    """Generate a unique temporary name. The leading underscore hides it from Spark's readers."""
    return f"_draft-{uuid.uuid4().hex}"
