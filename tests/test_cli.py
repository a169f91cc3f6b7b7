"""The command line runs a daily run and a rebuild end to end."""

from test_warehouse import EVENTS, _topic

from reelstats.__main__ import main
from reelstats.sources.publishing import PublishedWarehouse
from reelstats.sources.warehouse import Warehouse


def test_daily_run_and_rebuild_from_the_command_line(spark, tmp_path, capsys):
    topic = str(tmp_path / "topic")
    _topic(spark, EVENTS).write.parquet(topic)
    warehouse = str(tmp_path / "wh")
    main(["daily-run", "--topic", topic, "--warehouse", warehouse, "--date", "2024-03-09"])
    assert "v1" in capsys.readouterr().out
    main(["rebuild", "--warehouse", warehouse, "--dates", "2024-03-09"])
    top = [tuple(r) for r in Warehouse(spark, warehouse).read("top").orderBy("rank").collect()]
    assert top == [("v1", 2, 1, "2024-03-09"), ("v2", 0, 2, "2024-03-09")]
    published = str(tmp_path / "published")
    main(["daily-run", "--publish", "--topic", topic, "--warehouse", published, "--date", "2024-03-09"])
    main(["rebuild", "--publish", "--warehouse", published, "--dates", "2024-03-09"])
    seen = PublishedWarehouse(spark, published)
    assert [tuple(r) for r in seen.read("top").orderBy("rank").collect()] == top and seen.number() == 2
