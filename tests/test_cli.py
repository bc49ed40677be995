"""Tests for the CLI and Spark session configuration."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import Shop, change, make_exported_sale, loaded, message, sale
from tests.support import list_data_files, to_sorted_rows
from tillhouse.cli import main
from tillhouse.jobs import JOBS
from tillhouse.operators.reuse import materialize
from tillhouse.plans.daily_summary import summary_table
from tillhouse.schemas import SALES
from tillhouse.session import new_scratch_dir, temporary_work_area
from tillhouse.sources.lake import BY_SALE_DATE
from tillhouse.streaming.landing import landing_table


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", jobs_doc, re.MULTILINE)) == sorted(
        JOBS
    )


def test_run_writes_result_to_output_path(spark, shop, tmp_path):
    shop.add("sales_staging", loaded(sale("T1")))
    main(
        [
            "run",
            "store_revenue_summary",
            "--data",
            shop.dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(1, 10, 1)]


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("customer_rfm --today 2024-03-11", "recency_days", [10]),
        ("store_reporting_gaps --period 2024-03-01..2024-03-03", "gap_days", [2, 3]),
        ("staged_sales --cutoffs 2024-03-02T03:00+01:00", "quantity", []),
        (
            "fact_sales_by_sale_time --cutoffs 2024-01-01 none --lookback 1.5",
            "quantity",
            [1],
        ),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(
    spark, shop, tmp_path, command, column, expected
):
    shop.add("sales_staging", loaded(sale("T1")))
    main(
        ["run", *command.split(), f"--data={shop.dir}", f"--output={tmp_path / 'out'}"]
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out")), column) == list(
        zip(expected)
    )


def test_nightly_restate_removes_corrected_sale_from_original_date(
    spark, lake, tmp_path
):
    for day in ("2024-03-01", "2024-03-02"):
        shop = Shop(spark, tmp_path / day)
        shop.add("oltp_sales", make_exported_sale("T1", day))
        main(
            [
                "nightly",
                f"--data={shop.dir}",
                f"--lake={lake.root}",
                f"--day={day}",
                "--restate",
            ]
        )
    assert to_sorted_rows(summary_table(lake).read(), "sale_date") == [
        (date(2024, 3, 2),)
    ]


def test_backfill_loads_earlier_days_and_is_readable_by_reports(
    spark, shop, lake, tmp_path
):
    shop.add(
        "oltp_sales",
        make_exported_sale("T1", "2024-01-01"),
        make_exported_sale("T2", "2024-03-02"),
    )
    main(
        [
            "nightly",
            f"--data={shop.dir}",
            f"--lake={lake.root}",
            "--day=2024-03-01",
            "--backfill",
        ]
    )
    assert to_sorted_rows(summary_table(lake).read(), "transaction_count") == [(1,)]

    for job in ("fact_coverage", "late_arrival_curve"):
        output_path = str(tmp_path / job)
        main(
            [
                "run",
                job,
                f"--data={shop.dir}",
                f"--warehouse={lake.root}",
                f"--output={output_path}",
            ]
        )
        assert to_sorted_rows(spark.read.parquet(output_path), "sale_count") == [(1,)]


def test_table_option_overrides_raw_table_name(spark, shop, tmp_path):
    shop.add("sales_staging", loaded(sale("T1")))
    shop.raw.staging(SALES).replace(1, 2, "store_id").write.parquet(
        f"{shop.dir}/tills.parquet"
    )
    options = [
        f"--data={shop.dir}",
        "--table=sales_staging=tills",
        f"--output={tmp_path / 'out'}",
    ]
    main(["run", "store_revenue_summary", *options])
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(2, 10, 1)]


def test_stream_processes_available_data_and_terminates(shop, lake):
    shop.add("sales_topic", message(0, sale("T1")))
    main(["stream", "hourly_sales", f"--data={shop.dir}", f"--lake={lake.root}"])
    assert to_sorted_rows(lake.table("marts", "hourly_sales").read(), "revenue") == [
        (10,)
    ]


def test_records_per_file_option_limits_landing_file_size(shop, lake):
    shop.add("sales_cdc", *[change(n, sale(f"T{n}")) for n in range(5)])
    main(
        [
            "stream",
            "landing",
            f"--data={shop.dir}",
            f"--lake={lake.root}",
            "--records-per-file=1",
        ]
    )
    assert len(list_data_files(landing_table(lake))) == 5


def test_compacts_and_expires_table_by_path(shop, lake):
    shop.add("sales_staging", loaded(sale("T1")), loaded(sale("T2", "2020-01-01")))
    sales_df = shop.raw.staging(SALES)
    table = (
        lake.table("bronze", "sales/history", BY_SALE_DATE)
        .append(sales_df)
        .append(sales_df)
    )
    main(["compact", str(table.location)])
    assert len(list_data_files(table)) == 2
    main(["expire", str(table.location), "--today=2024-03-04", "--days=90"])
    assert to_sorted_rows(table.read(), SALES.key) == [("T1",)]


def test_temporary_work_area_cleans_up_only_its_own_directories(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with temporary_work_area(spark):
        scratch_file = Path(
            materialize(spark.range(3), "numbers").inputFiles()[0].removeprefix("file:")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert existing_df.count() == materialize(existing_df, "numbers").count() == 3


def test_scratch_dir_on_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_dir(session, "edges").startswith(
        "hdfs:///shared/tillhouse/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_cluster_session({}), "edges")
