"""Helpers for reading SQL metrics from an executed physical plan."""


def _walk_plan(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    else:
        yield plan
        for i in range(plan.children().size()):
            yield from _walk_plan(plan.children().apply(i))


def _get_metric_values(df, node_prefix, metric_name):
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric_name).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    ]


def get_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle. The DataFrame must already have been collected."""
    return _get_metric_values(df, "Exchange", "shuffleRecordsWritten")


def get_scan_row_counts(df):
    """Return the number of rows read by each scan. The DataFrame must already have been collected."""
    return _get_metric_values(df, "Scan", "numOutputRows")
