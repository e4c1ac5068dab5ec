"""Files on any storage that Spark names by URI, opened from Python on the executors."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path inside it. Hadoop's names for S3 are understood, and letters
    beyond ASCII may be escaped or not."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]://", "s3://", uri), safe="%/:?&=@+,;") if ":" in uri else uri)
