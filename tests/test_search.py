import json
import math
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from orthoweave.plans import sql as plans_sql
from orthoweave.plans.mapping import ortholog_mapping_by_owner
from orthoweave.search.collection import (
    SearchCollection,
    build_search_documents,
    search_index_load,
)
from orthoweave.search.documents import DOCUMENTS_FOLDER, mouse_gene_documents
from tests.comparison import assert_same_rows, run_query, to_sorted_tuples
from tests.tables import records, write_extracts


def test_index_load_creates_one_document_per_record(spark, odd_extracts):
    documents = search_index_load(spark, odd_extracts)
    expected = [
        tuple(
            None if isinstance(v, float) and not math.isfinite(v) else v for v in record
        )
        for record in to_sorted_tuples(run_query(odd_extracts, plans_sql.GENE_RECORDS))
    ]
    assert_same_rows(documents.drop("id", "keywords"), expected)
    assert documents.select("id").distinct().count() == len(expected)


def test_index_load_overwrites_collection_with_stable_ids(spark, tmp_path):
    collection = SearchCollection.in_folder(str(tmp_path / "collection"))

    def load_release(release, *genes):
        folder = write_extracts(
            tmp_path / release, mouse_gene=records("id name", *genes)
        )
        documents = search_index_load(spark, folder, collection=collection)
        return dict(documents.select("mg_id", "id").collect())

    def search(keyword):
        documents = collection.documents(spark).collect()
        return sorted(row.mg_id for row in documents if keyword in row.keywords)

    old_ids = load_release("old", (1, "withdrawn kinase"), (2, "unnamed"))
    new_ids = load_release("new", (2, "Zölmér kinase, type 2"), (3, "kinase 3"))
    assert new_ids[2] == old_ids[2]
    assert (search("kinase"), search("zölmér"), search("withdrawn")) == (
        [2, 3],
        [2],
        [],
    )


def test_connector_receives_every_row_with_unique_id(spark, odd_extracts, tmp_path):
    class Writer(DataSourceWriter):
        """Fake search service writer that stores one document per ID."""

        def __init__(self, folder):
            self.folder = folder

        def write(self, documents):
            for document in documents:
                Path(self.folder, document.id).write_text(str(document.o_id))
            return WriterCommitMessage()

    class Connector(DataSource):
        def writer(self, schema, overwrite):
            assert overwrite
            return Writer(self.options["collection"])

    spark.dataSource.register(Connector)
    mapping = ortholog_mapping_by_owner(spark, odd_extracts)
    SearchCollection("Connector", {"collection": str(tmp_path)}).replace(
        build_search_documents(mapping)
    )
    assert_same_rows(
        [(int(file.read_text()),) for file in tmp_path.iterdir()], mapping[["o_id"]]
    )


def test_missing_document_key_column_raises(spark, empty_extracts):
    with pytest.raises(ValueError, match="lacks columns that identify"):
        build_search_documents(
            ortholog_mapping_by_owner(spark, empty_extracts).drop("hmf_id")
        )


def test_document_export_writes_json_lines_and_overwrites_output(
    spark, odd_extracts, tmp_path
):
    folder = write_extracts(
        tmp_path / "extracts", mouse_gene=records("id symbol", (1, "a\nb"))
    )
    mouse_gene_documents(spark, odd_extracts, str(tmp_path))
    mouse_gene_documents(spark, folder, str(tmp_path))
    files = (tmp_path / DOCUMENTS_FOLDER).glob("*.json")
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == [
        {
            "mouse_gene_id": 1,
            "symbol": "a\nb",
            "synonyms": [],
            "alleles": [],
            "orthologs": [],
        }
    ]
