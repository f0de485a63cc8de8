import json

import pytest

from orthoweave.catalog.build import build_dataset, gene_records_display
from orthoweave.catalog.model import Catalog, CatalogError
from orthoweave.sources import Sources
from tests.comparison import assert_matches_sql

GENES = {"table": "mouse_gene", "prefix": "g", "key": "id"}
BINS = {"table": "fusil", "prefix": "b", "key": "mouse_gene_id"}


def build_custom_dataset(spark, folder, dataset_spec, **aliases):
    catalog = Catalog.from_dict({"aliases": aliases, "datasets": {"own": dataset_spec}})
    return build_dataset(Sources(spark, folder), catalog.dataset("own"))


def write_display_catalog(folder, *columns):
    section = {"table": "fusil", "prefix": "f", "display": columns}
    path = folder / "catalog.json"
    path.write_text(
        json.dumps({"entities": {"bin": {"public_id": "f_id", "sections": [section]}}})
    )
    return str(path)


def test_builds_custom_dataset_from_spec(spark, odd_extracts):
    filters = {
        "table": "filters",
        "prefix": "m_",
        "key": "mouse_gene_id",
        "exclude": ["id"],
    }
    dataset_spec = {
        **BINS,
        "exclude": ["id", "ortholog_id", "bin"],
        "attach": [filters],
    }
    assert_matches_sql(
        build_custom_dataset(
            spark, odd_extracts, dataset_spec, filters="mouse_mapping_filter"
        ),
        odd_extracts,
        """
        SELECT mouse_gene_id AS b_mouse_gene_id, bin_code AS b_bin_code, gene_id AS m_mouse_gene_id
        FROM fusil LEFT JOIN mapping_filter ON gene_id = mouse_gene_id AND species = 'mouse'
        """,
    )


@pytest.mark.parametrize(
    ("attached", "complaint"),
    [
        ({**BINS, "table": "bins"}, "neither a source nor an alias"),
        ({**BINS, "key": "gene"}, "fusil has no column gene"),
        ({**BINS, "parent_key": "gene"}, "mouse_gene has no column gene"),
        ({**BINS, "exclude": ["colour"]}, "fusil has no column colour"),
        ({**BINS, "prefix": "G"}, "collide: g_id"),
        ({**BINS, "colour": "red"}, "unknown fields"),
        ({"table": "fusil"}, "missing"),
    ],
)
def test_rejects_invalid_dataset_spec(spark, empty_extracts, attached, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_custom_dataset(spark, empty_extracts, {**GENES, "attach": [attached]})


def test_rejects_unknown_names():
    with pytest.raises(CatalogError, match="'rat_gene'"):
        Catalog.from_dict({"aliases": {"r": "rat_gene"}})
    with pytest.raises(CatalogError, match="no dataset"):
        Catalog.load().dataset("rats")
    with pytest.raises(CatalogError, match="no entity"):
        Catalog.load().entity("rat")


def test_reads_display_columns_from_catalog_file(spark, empty_extracts, tmp_path):
    path = write_display_catalog(tmp_path, "bin_code", "bin")
    assert gene_records_display(spark, empty_extracts, path).columns == [
        "f_bin_code",
        "f_bin",
    ]


def test_rejects_unknown_display_column(spark, empty_extracts, tmp_path):
    with pytest.raises(ValueError, match="no column f_colour"):
        gene_records_display(
            spark, empty_extracts, write_display_catalog(tmp_path, "colour")
        )
