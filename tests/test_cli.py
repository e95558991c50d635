"""The command line runs a job end to end on the session it finds."""

import os

from siterisk.__main__ import main
from siterisk.session import OUTPUT_DIR_CONF, scale_settings
from siterisk.sinks import artifacts as art


def test_site_risk_command_publishes_a_run(spark, sf0001, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "cli")
    try:
        main(["site-risk", "--tables", sf0001, "--out", out])
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert "scored" in capsys.readouterr().out
    assert art.newest_run(spark, out, art.EXPORTS) is not None


def test_scale_settings_size_partitions_from_input():
    conf = scale_settings(100 * 10**12, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) >= 100 * 10**12 // (256 << 20)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(10, 8)["spark.sql.shuffle.partitions"]) == 16
