"""Connected components of small graphs, in one partition and in many."""

from formledger.llm.components import connected_components


def test_small_graphs_take_few_tasks(spark):
    """Both ways find the same components; only the graph that is dealt out shuffles in every round."""
    chain = [(i, i + 1) for i in range(20)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (200, 200), (300, 299), (299, 300)], "a long, b long")
    expected = {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 140)} | {(299, 299), (300, 299)}
    tracker, tasks = spark.sparkContext.statusTracker(), []
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for options in ({}, {"small": 0}):
            spark.sparkContext.setJobGroup(f"components {options}", "")
            assert {tuple(r) for r in connected_components(links, **options).collect()} == expected
            jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"components {options}"))
            stages = [tracker.getStageInfo(s) for s in {s for j in jobs if j for s in j.stageIds}]
            tasks.append(sum(s.numTasks for s in stages if s))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert 3 * tasks[0] < tasks[1]
