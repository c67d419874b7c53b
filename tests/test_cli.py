import numpy as np
import pytest

from fitwright.cli import get_jobs, main
from fitwright.sources.releases import get_latest_release
from tests.support.tables import make_catalog_json
from tests.support.tiff import make_tiff


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_jobs())


def test_passes_options_to_job(spark, tables, output):
    main(["pca_reduce", tables, "--output", output, "--components", "3"])
    assert get_latest_release(spark, output).read_table("points").columns == [
        "point_id",
        "label",
        "pc1",
        "pc2",
        "pc3",
    ]


def test_publishes_result_of_read_only_job(spark, tables, output):
    main(
        [
            "linreg_rate_sweep",
            tables,
            "--rates",
            "0.001",
            "0.002",
            "--step-counts",
            "5",
            "--output",
            output,
        ]
    )
    result_df = get_latest_release(spark, output).read_table("result")
    assert sorted(result_df.select("rate", "iterations").collect()) == [
        (0.001, 5),
        (0.002, 5),
    ]


def test_reads_directory_without_manifest(spark, tmp_path, output):
    (input_dir := tmp_path / "files").mkdir()
    (input_dir / "scene_4_mask_v2.tif").write_bytes(
        make_tiff(np.ones((1, 1, 1), np.uint8))
    )
    (input_dir / "bot_12.json").write_text(make_catalog_json(("hello", ["hi"], [])))
    main(["raster_header_scan", str(input_dir), "--output", output])
    assert get_latest_release(spark, output).read_table("result").select(
        "readable", "dtype"
    ).collect() == [(True, "uint8")]
    main(["raster_scan", str(input_dir), "--result", output])
    assert get_latest_release(spark, output).read_table("result").drop(
        "file_id"
    ).collect() == [(1, 0, 0, 4, "mask", 1.0)]
    main(["intents_scan", str(input_dir), "--output", output])
    assert get_latest_release(spark, output).read_table("result").collect() == [
        (12, 0, "hello", ["hi"], [], True)
    ]


def test_missing_data_exits_with_message_instead_of_traceback(spark, own_tables):
    with pytest.raises(SystemExit, match="No student"):
        main(["score_line_predict", own_tables.add("exam_results", [])])
