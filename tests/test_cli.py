from datetime import date

import pyarrow.parquet as pq
import pytest

from starmart.cli import build_parser, main
from starmart.functions.dates import DateRange
from starmart.jobs import JOBS
from tests.support import run_reference_sql


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out
    assert all(name in parser.format_help() for name in JOBS)


def test_options_are_parsed_to_job_parameter_types():
    parse = build_parser().parse_args
    args = parse(
        ["rebuild_warehouse", "in", "--calendar", "1995-01-01..2001-12-31", "--resume"]
    )
    assert (args.calendar, args.resume) == (
        DateRange(date(1995, 1, 1), date(2001, 12, 31)),
        True,
    )
    assert parse(["append_sales_batches", "in", "--starts", "2024-05-01"]).starts == [
        date(2024, 5, 1)
    ]


def test_result_is_written_in_full_or_printed(spark, awkward, root, capsys):
    main(["check_domain", awkward, "--output", root])
    assert (
        pq.read_table(root).num_rows
        == run_reference_sql(awkward, "check_domain").num_rows
    )
    main(["check_domain", awkward])
    assert "stray_value" in capsys.readouterr().out
