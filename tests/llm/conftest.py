import pickle
import subprocess
import sys
from collections.abc import Iterator

import pytest
from pyspark import cloudpickle

_ISOLATED_UNPICKLE_SCRIPT = """
import pickle, sys, unittest.mock
sys.modules["tillhouse"] = None
with unittest.mock.patch("pyspark.core.broadcast._from_id"):
    for payload in pickle.load(sys.stdin.buffer):
        pickle.loads(payload)
"""


@pytest.fixture(scope="package", autouse=True)
def executors_need_no_library() -> Iterator[None]:
    """Verify that everything these tests serialize for executors can be unpickled without ``tillhouse`` installed."""
    payloads = set()

    def recording_dumps(*args, dumps=cloudpickle.dumps) -> bytes:
        payloads.add(payload := dumps(*args))
        return payload

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle, "dumps", recording_dumps)
        yield
    subprocess.run(
        [sys.executable, "-c", _ISOLATED_UNPICKLE_SCRIPT],
        input=pickle.dumps(payloads),
        check=True,
    )
