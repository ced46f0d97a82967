from vitrine.__main__ import job_names, main


def test_lists_every_job_with_a_description(capsys):
    names = job_names()
    assert {"refresh_warehouse", "store_daily_performance", "kpi_online_share"} <= set(names)
    assert "restate_store_daily" not in names
    assert all(names.values())
    assert main(["list"]) == 0
    assert "kpi_net_revenue" in capsys.readouterr().out


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
