"""Direct file access from tasks, for file names that Spark's readers reject or its writers cannot set."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession

from quotelake.sources import files
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Maps Arrow S3 client options to their Hadoop configuration keys.
_S3_OPTIONS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "role_arn": "fs.s3a.assumed.role.arn",
    "region": "fs.s3a.endpoint.region",
    "endpoint_override": "fs.s3a.endpoint",
}


@dataclass(frozen=True)
class DirectFolder:
    """A directory and the session's Hadoop configuration, so tasks can access it the same way Spark does."""

    root: str
    settings: Mapping[str, str] = field(repr=False)

    def connect(self) -> pyarrow.fs.FileSystem:
        """Return an Arrow file system. Schemes other than ``file`` and S3 use Hadoop's client via libhdfs."""
        scheme, authority = urlsplit(self.root)[:2]
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem()
        if scheme.startswith("s3"):
            bucket_prefix = f"fs.s3a.bucket.{authority}."
            options = {
                option: self.settings.get(key.replace("fs.s3a.", bucket_prefix))
                or self.settings.get(key)
                for option, key in _S3_OPTIONS.items()
            }
            return pyarrow.fs.S3FileSystem(
                **{option: value for option, value in options.items() if value}
            )
        return pyarrow.fs.HadoopFileSystem(
            f"{scheme}://{authority}", port=0, extra_conf=dict(self.settings)
        )

    def path_of(self, relative_path: str) -> str:
        """Resolve a path under the root directory to the format the Arrow file system expects."""
        scheme, authority = urlsplit(self.root)[:2]
        base_path = self.root.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        base_path = (
            authority + base_path if scheme.startswith("s3") else base_path
        ).rstrip("/")
        path = posixpath.normpath(f"{base_path}/{relative_path}")
        if not path.startswith(f"{base_path}/"):
            raise ValueError(f"{relative_path} lies outside the raw zone.")
        return path


def resolve_direct_folder(spark: SparkSession, directory: str) -> DirectFolder:
    """Create a ``DirectFolder``, resolving mount points such as ``viewfs``. The directory must exist."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, directory)
    root = file_system.resolvePath(hadoop_path).toString()
    if root.startswith("file:"):
        return DirectFolder(root, {})
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return DirectFolder(root, dict(hadoop_conf.getPropsWithPrefix("")))
