from pathlib import Path
from urllib.parse import urlparse

import pytest

from stockflow.llm import frames, memory

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_workspace_restores_config_and_deletes_files_on_error(spark):
    original_value = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    with pytest.raises(KeyError), frames.workspace(spark) as materialize:
        files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert (
            files
            and all(path.exists() for path in files)
            and spark.conf.get(ARROW_BATCH_BYTES_CONF) != original_value
        )
        raise KeyError
    assert (
        not any(path.exists() for path in files)
        and spark.conf.get(ARROW_BATCH_BYTES_CONF) == original_value
    )


def test_releases_memory_after_each_materialization(spark, monkeypatch):
    release_calls = []
    monkeypatch.setattr(
        frames,
        "release_freed_memory",
        lambda session: release_calls.append(memory.release_freed_memory(session)),
    )
    with frames.workspace(spark) as materialize:
        initial_calls = len(release_calls)
        assert materialize(materialize(spark.range(3))).count() == 3
        assert len(release_calls) == initial_calls + 2


def test_shrink_executor_heaps_triggers_garbage_collection(spark):
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    methods = spark._jvm.Class.forName(
        "java.lang.management.GarbageCollectorMXBean"
    ).getMethods()
    count_method = next(
        method for method in methods if method.getName() == "getCollectionCount"
    )
    initial_gc_count = sum(
        count_method.invoke(collector, None) for collector in collectors
    )
    for _ in range(3):
        memory.shrink_executor_heaps(spark)
    assert (
        sum(count_method.invoke(collector, None) for collector in collectors)
        >= initial_gc_count + 3
    )
