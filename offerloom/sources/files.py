"""Basic file operations on any file system that Spark is configured for."""

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        fs, path = self._resolve(folder)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        fs, path = self._resolve(location)
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not create {location}")
