import pytest

from orthoweave.catalog import sql as catalog_sql
from orthoweave.catalog.model import Catalog
from orthoweave.changes import sql as changes_sql
from orthoweave.cli import PASSWORD_ENV_VAR, main
from orthoweave.jobs import PUBLISHERS, REPORTS, STREAMS
from orthoweave.plans import sql
from orthoweave.quality import verification
from orthoweave.sources import SOURCES
from orthoweave.streaming import sql as streaming_sql
from orthoweave.streaming.alleles import current_allele_categories
from tests.comparison import assert_matches_sql
from tests.databases import DERBY, PASSWORD, USER, create_database


@pytest.fixture(scope="module")
def database(spark, tiny_extracts):
    """Create a database with only the source tables required for a release."""
    return create_database(spark, tiny_extracts, set(SOURCES) - {"embryo_viability"})


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["release", "in"],
        ["run", "nothing", "in", "out"],
        ["release", "in", "out", PASSWORD],
    ],
)
def test_invalid_arguments_exit_with_usage_error(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    stderr = capsys.readouterr().err
    assert exc_info.value.code == 2
    assert stderr.startswith("usage:")
    assert PASSWORD not in stderr


def test_release_from_jdbc_source(
    spark, database, tiny_extracts, output, capsys, caplog
):
    jdbc_args = ["--user", USER, "--password", PASSWORD, "--jdbc-driver", DERBY]
    main(["release", database.url, output, *jdbc_args])

    records_path = f"{output}/gene_records"
    mapping_path = f"{output}/ortholog_mapping"
    assert_matches_sql(
        spark.read.parquet(records_path), tiny_extracts, sql.GENE_RECORDS
    )
    assert_matches_sql(
        spark.read.parquet(mapping_path), tiny_extracts, sql.ORTHOLOG_MAPPING
    )
    logs = caplog.text + "".join(capsys.readouterr())
    assert all(
        location in logs
        for location in ("jdbc:derby:memory", records_path, mapping_path)
    )
    assert PASSWORD not in logs


def test_extract_with_range_partitioning(
    spark, database, tiny_extracts, output, monkeypatch
):
    monkeypatch.setenv(PASSWORD_ENV_VAR, PASSWORD)
    range_args = ["--ranges", "3", "--bounds", "0", "999999"]
    main(["extract", "ortholog", database.url, output, "--user", USER, *range_args])
    assert_matches_sql(
        spark.read.parquet(f"{output}/ortholog"), tiny_extracts, sql.ORTHOLOG_CALLS
    )


def test_limited_release_can_be_previewed_and_indexed(
    spark, tiny_extracts, output, capsys
):
    main(["release", tiny_extracts, output, "--limit", "3"])
    main(["preview", f"{output}/gene_records", "--rows", "2", "--order-by", "o_id"])
    assert capsys.readouterr().out.count(" mgs_synonyms = ") == 2

    index = f"{output}/index"
    main(
        [
            "index",
            f"{output}/ortholog_mapping",
            "--format",
            "json",
            "--option",
            f"path={index}",
        ]
    )
    assert spark.read.json(index).select("id").distinct().count() == 3


def test_verify_fails_when_sources_do_not_match_release(spark, tiny_extracts, output):
    main(["release", tiny_extracts, output, "--with-changes"])
    main(["verify", tiny_extracts, output, "--with-changes"])
    with pytest.raises(SystemExit, match="does not match"):
        main(["verify", tiny_extracts, output])


def test_incomplete_build_fails_and_preserves_existing_release(
    spark, tiny_extracts, output, monkeypatch
):
    command = ["run", "release_build_verified", tiny_extracts, output]
    main(command)
    # Simulate a build that drops rows.
    datasets = verification.build_datasets(spark, tiny_extracts)
    truncated_datasets = {name: df.limit(3) for name, df in datasets.items()}
    monkeypatch.setattr(verification, "build_datasets", lambda *_: truncated_datasets)
    with pytest.raises(SystemExit, match="does not match"):
        main(command)
    records_df = spark.read.parquet(f"{output}/gene_records")
    assert_matches_sql(records_df, tiny_extracts, sql.GENE_RECORDS)


def test_published_release_supports_reports_and_lookups(
    spark, odd_extracts, tmp_path, output
):
    main(["release", odd_extracts, output])
    main(["run", "gene_records_display", output, output, "--published"])
    display_df = spark.read.parquet(f"{output}/gene_records_display")
    assert_matches_sql(display_df, odd_extracts, catalog_sql.GENE_RECORDS_DISPLAY)
    with pytest.raises(SystemExit, match="Only these jobs"):
        main(["run", "mouse_gene_wide", output, output, "--published"])

    ids_file = tmp_path / "list.txt"
    ids_file.write_text("ACC:0\n")
    main(
        [
            "lookup",
            "ortholog_mapping",
            str(ids_file),
            f"{output}/ortholog_mapping",
            output,
        ]
    )
    expected_sql = (
        f"SELECT mg_symbol FROM ({sql.ORTHOLOG_MAPPING}) WHERE hg_hgnc_acc_id = 'ACC:0'"
    )
    results_df = spark.read.parquet(f"{output}/answers").select("mg_symbol")
    assert_matches_sql(results_df, odd_extracts, expected_sql)


def test_exports_merged_table_as_plain_parquet(spark, tiny_extracts, output):
    main(["run", "ortholog_merge", tiny_extracts, output])
    main(["export", "ortholog_merge", output, output])
    exported_df = spark.read.parquet(f"{output}/current")
    assert_matches_sql(exported_df, tiny_extracts, changes_sql.MERGED_ORTHOLOGS)


def test_report_from_landed_sources_and_change_feed(spark, tiny_extracts, output):
    landing_dir = f"{output}/landed"
    main(["run", "source_landing", tiny_extracts, landing_dir])
    feed_db = create_database(spark, tiny_extracts, ["ortholog_change"])
    main(
        [
            "extract",
            "ortholog_change",
            feed_db.url,
            landing_dir,
            "--user",
            USER,
            "--ranges",
            "2",
        ]
    )
    main(["run", "mapping_release_diff", landing_dir, output, "--landed"])
    report_df = spark.read.parquet(f"{output}/mapping_release_diff")
    assert_matches_sql(report_df, tiny_extracts, changes_sql.MAPPING_RELEASE_DIFF)


def test_lookup_uses_public_id_of_each_entity(spark, odd_extracts, tmp_path, output):
    main(["run", "gene_records_publish", odd_extracts, output])
    (tmp_path / "list.txt").write_text("ACC:0\nACC:0\nunknown\n777\n")
    public_ids = {
        "mouse_gene": "mg_mgi_gene_acc_id",
        "human_gene": "hg_hgnc_acc_id",
        "ortholog": "o_mouse_gene_id::VARCHAR",
    }
    for entity, public_id in public_ids.items():
        main(
            [
                "lookup",
                entity,
                str(tmp_path / "list.txt"),
                f"{output}/gene_records",
                output,
            ]
        )
        expected_sql = f"""
            SELECT identifier, {", ".join(Catalog.load().display_columns)}
            FROM (SELECT unnest(['ACC:0', 'unknown', '777']) AS identifier)
            LEFT JOIN ({sql.GENE_RECORDS}) ON identifier = {public_id}
        """
        assert_matches_sql(
            spark.read.parquet(f"{output}/answers"), odd_extracts, expected_sql
        )


def test_builds_catalog_dataset(spark, tiny_extracts, output):
    main(["build", "ortholog_evidence", tiny_extracts, output])
    evidence_df = spark.read.parquet(f"{output}/ortholog_evidence")
    assert_matches_sql(evidence_df, tiny_extracts, catalog_sql.ORTHOLOG_EVIDENCE)


@pytest.mark.parametrize(
    ("text", "flags"),
    [
        ("SELECT clin_human_gene_id AS gene FROM clingen;", []),
        ("SELECT c.human_gene_id AS gene FROM CLINGEN c", ["--plain"]),
    ],
)
def test_runs_custom_sql_query(spark, tiny_extracts, tmp_path, output, text, flags):
    (tmp_path / "query.sql").write_text(text)
    main(["sql", str(tmp_path / "query.sql"), tiny_extracts, output, *flags])
    expected_sql = (
        "SELECT human_gene_id AS gene FROM human_annotation WHERE provider = 'clingen'"
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/query"), tiny_extracts, expected_sql
    )


def test_stream_writes_readable_table(spark, tiny_extracts, tmp_path):
    main(["stream", "stream_allele_categories", tiny_extracts, str(tmp_path)])
    categories_df = current_allele_categories(spark, str(tmp_path))
    assert_matches_sql(categories_df, tiny_extracts, streaming_sql.ALLELE_CATEGORIES)


def test_lists_jobs_and_catalog(capsys):
    main(["jobs"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == [*PUBLISHERS, *REPORTS, *STREAMS]
    main(["catalog"])
    assert "FUSIL bin categories: f_bin, f_bin_code" in capsys.readouterr().out
