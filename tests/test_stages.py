"""End-to-end CLI tests of the three stages, using a synthetic CSV catalog and hand-computed expected results."""

import json
import logging
from collections import Counter

import pytest

from tendertrace.cli import main
from tendertrace.config import ConfigError, parse_config
from tendertrace.jobs import stages
from tendertrace.jobs.build import build_log
from tendertrace.sources.catalog import Catalog
from tests.comparing import read_parts, collect_sorted_rows

SOURCE_FILES = {
    "TENDER_NOTICE": """\
cig;cig_accordo_quadro;cod_cpv;settore;sezione_regionale;oggetto_principale_contratto;importo_lotto;\
cod_tipo_scelta_contraente;cod_modalita_realizzazione;anno_pubblicazione;data_pubblicazione
C01;;45233140-2;SETTORI ORDINARI;SEZIONE REGIONALE LOMBARDIA;LAVORI;6000000;1;1;2020;2020-01-31
C01;;45233140-2;SETTORI ORDINARI;SEZIONE REGIONALE LOMBARDIA;LAVORI;6000000;1;1;2020;2020-01-31
C02;;03110000-5;SETTORI ORDINARI;SEZIONE REGIONALE LAZIO;FORNITURE;215000;24;1;2021;2021-02-28
C03;;72000000-5;SETTORI ORDINARI;SEZIONE REGIONALE  PROVINCIA AUTONOMA DI BOLZANO;SERVIZI;300000;4;7;2021;2021-01-15
C04;;;SETTORI ORDINARI;;SERVIZI;100000;1;1;2019;2019-05-10
C05;;45000000-7;SETTORI ORDINARI;SEZIONE REGIONALE PIEMONTE;LAVORI;1000000;8;11;2021;2021-01-01
C06;;90910000-9;SETTORI ORDINARI;SEZIONE REGIONALE CENTRALE;SERVIZI;500000;1;1;2018;2018-03-01
C07;;85000000-9;SETTORI ORDINARI;SEZIONE REGIONALE VENETO;SERVIZI;NaN;1;1;2017;2017-06-01
C08;;33600000-6;SETTORI ORDINARI;SEZIONE REGIONALE UMBRIA;FORNITURE;50000;27;1;2016;2016-04-04
C09;;45000000-7;SETTORI ORDINARI;SEZIONE REGIONALE LAZIO;LAVORI;80000;1;1;2020;2020-01-10
C10;;45000000-7;SETTORI ORDINARI;NON CLASSIFICATO;LAVORI;80000;1;1;2020;2020-01-10
C11;F01;45000000-7;SETTORI ORDINARI;SEZIONE REGIONALE LAZIO;LAVORI;80000;1;1;2020;2020-01-10
C12;;45000000-7;SETTORI SPECIALI;SEZIONE REGIONALE LAZIO;LAVORI;80000;1;1;2020;2020-01-10
C13;;45000000-7;SETTORI ORDINARI;SEZIONE REGIONALE LAZIO;LAVORI;80000;1;1;2020;
""",
    "AWARDS": """\
cig;id_aggiudicazione;data_aggiudicazione_definitiva
C01;1;2020-02-10
C01;2;2020-02-10
C02;3;2021-03-31
C03;4;2021-02-01
C04;5;
C05;6;2021-01-01
C09;7;2019-12-01
C10;8;2020-06-01
C13;9;2020-06-01
C99;10;not-a-date
""",
    "CONTRACT_END": """\
cig;data_effettiva_ultimazione
C01;2020-02-29
C03;2021-03-30
C05;2022-01-16
C06;2018-09-01
""",
}
EXPECTED_REPORT = [
    ["S", "4", "2.12", "1.25", "2.84"],
    ["U", "1", "1.1", "1.1", ""],
    ["W", "2", "6.75", "6.75", "8.13"],
]


class Project:
    """A test project with a catalog, an ID list and a config file that references both."""

    def __init__(self, root):
        self.catalog, self.ids, self.out, self.config = (
            root / name for name in ("in", "ids.csv", "out", "rules.json")
        )
        self.catalog.mkdir()
        for name, text in SOURCE_FILES.items():
            (self.catalog / f"{name}.csv").write_text(text)
        self.ids.write_text(
            "cig_ted\nC01\nC01\nC02\nC03\nC04\nC05\nC06\nC07\nC09\nC77\n"
        )
        folders = {
            "catalog": str(self.catalog),
            "listed_ids": str(self.ids),
            "output": str(self.out),
        }
        self.config.write_text(
            json.dumps({"extends": "procurement_file_per_event", "folders": folders})
        )

    def run(self, *args: str) -> int:
        return main([*args, "--config", str(self.config)])

    def column(self, output: str, name: str = "case_id") -> list[str]:
        return [row[name] for row in read_parts(self.out / output)]

    def values(self, output: str) -> list[list[str]]:
        return [list(row.values()) for row in read_parts(self.out / output)]


@pytest.fixture
def project(spark, tmp_path):
    return Project(tmp_path)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    project = Project(tmp_path_factory.mktemp("finished"))
    assert [
        project.run("build", "--strict"),
        project.run("restrict"),
        project.run("report", "--own-type"),
    ] == [0, 0, 0]
    return project


def test_build_sorts_log_fills_attributes_and_adds_case_lengths(finished):
    lengths = {
        "C01": 4,
        "C02": 2,
        "C03": 3,
        "C04": 1,
        "C05": 3,
        "C06": 2,
        "C07": 1,
        "C08": 1,
    }
    assert (
        finished.column("event_log.csv")
        == finished.column("case_ids.csv")
        == list(Counter(lengths).elements())
    )
    lines = [";".join(row) for row in finished.values("event_log.csv")]
    assert lines[5:12] == [
        "C02;AWARDS;2021-03-31 00:00:00;U;0;215000.0;03;LAZIO;24;1;2",
        "C03;TENDER_NOTICE;2021-01-15 00:00:00;S;0;300000.0;72;PA BOLZANO;4;7;3",
        "C03;AWARDS;2021-02-01 00:00:00;S;0;300000.0;72;PA BOLZANO;4;7;3",
        "C03;CONTRACT_END;2021-03-30 00:00:00;S;0;300000.0;72;PA BOLZANO;4;7;3",
        "C04;TENDER_NOTICE;2019-05-10 00:00:00;S;0;100000.0;;;1;1;1",
        "C05;TENDER_NOTICE;2021-01-01 00:00:00;W;0;1000000.0;45;PIEMONTE;8;11;3",
        "C05;AWARDS;2021-01-01 00:00:00;W;0;1000000.0;45;PIEMONTE;8;11;3",
    ]
    assert finished.values("invalid_dates.csv") == []


def test_restrict_deduplicates_rows_but_preserves_original_case_length(finished):
    case_ids = finished.column("restricted_log.csv")
    assert (len(case_ids), len(set(case_ids)), case_ids.count("C01")) == (15, 7, 3)
    assert (
        case_ids == sorted(case_ids)
        and finished.column("restricted_log.csv", "case_len")[0] == "4"
    )
    assert "UMBRIA" in finished.column("regions.csv", "sezione_regionale")


def test_each_threshold_splits_all_regional_rows(finished):
    def read_case_ids(label: str, side: str) -> list[str]:
        return list(
            dict.fromkeys(
                finished.column(f"threshold_splits/label={label}/side={side}")
            )
        )

    assert (read_case_ids("LAVORI", "above"), read_case_ids("LAVORI", "below")) == (
        ["C01"],
        ["C02", "C05"],
    )
    for label in ("SERVIZI", "FORNITURE"):
        assert (read_case_ids(label, "above"), read_case_ids(label, "below")) == (
            ["C01", "C05"],
            ["C02"],
        )


def test_own_type_splits_include_provinces_and_write_empty_partitions(finished):
    folders = [
        path.relative_to(finished.out)
        for path in finished.out.glob("own_type_splits/*/*/side=*")
    ]
    case_ids_by_partition = {
        "/".join(folder.parts[1:]): set(finished.column(folder)) for folder in folders
    }
    assert len(case_ids_by_partition) == 12
    assert {
        partition: case_ids
        for partition, case_ids in case_ids_by_partition.items()
        if case_ids
    } == {
        "scope=central/type=S/side=above": {"C06"},
        "scope=regional/type=S/side=above": {"C03"},
        "scope=regional/type=U/side=below": {"C02"},
        "scope=regional/type=W/side=above": {"C01"},
        "scope=regional/type=W/side=below": {"C05"},
    }


def test_duration_report_matches_expected_values(finished):
    assert finished.values("duration_by_type.csv") == EXPECTED_REPORT


def test_profiles_are_saved_per_table(project):
    overrides = {
        "profiled_columns": {
            "tender_notice": ["accordo_quadro", "oggetto_principale_contratto"]
        }
    }
    base_config = json.loads(project.config.read_text())
    assert (
        project.run("profile") == 1
    ), "the preset profiles columns that this catalogue lacks"
    overrides["profiled_columns"] |= {"awards": [], "contract_end": []}
    project.config.write_text(json.dumps(base_config | overrides))
    assert project.run("profile") == 0
    assert read_parts(project.out / "AWARDS_stats_missing.csv") == [
        {
            "file_name": "AWARDS.csv",
            "rows_num": "10",
            "cols_num": "3",
            "duplicated_rows": "0",
            "duplicated_rows_perc": "0.0",
            "Missing_cig": "0",
            "Missing_id_aggiudicazione": "0",
            "Missing_data_aggiudicazione_definitiva": "1",
        }
    ]
    assert project.column("TENDER_NOTICE_stats_distinct.csv", "Value") == [
        "0",
        "1",
        "W",
        "S",
        "U",
    ]
    assert project.column("TENDER_NOTICE_stats_distinct.csv", "Frequency (%)")[:3] == [
        "92.31",
        "7.69",
        "53.85",
    ]


def test_strict_build_fails_on_invalid_date_in_selected_case_and_keeps_previous_log(
    project, caplog
):
    (project.catalog / "TESTING.csv").write_text(
        "cig;data_cert_collaudo\nC02;31/12/2021\nC11;31/12/2021\n"
    )
    assert project.run("build", "--distinct-ids") == 0
    assert len(project.column("case_ids.csv")) == 8
    assert project.values("invalid_dates.csv") == [["C02", "TESTING", "31/12/2021"]]
    assert project.run("build", "--strict") == 1
    assert "case C02 has the invalid TESTING date '31/12/2021'" in caplog.text
    assert len(project.column("event_log.csv")) == 17


def test_run_resumes_and_reruns_only_stale_stages(project, monkeypatch, caplog):
    def run_and_list_executed_stages() -> list[str]:
        caplog.clear()
        with caplog.at_level(logging.INFO):
            assert project.run("run") == 0
        return [
            name
            for name in ("build", "restrict", "report")
            if f"stage {name} done" in caplog.text
        ]

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "restrict_and_count", raise_interrupt)
        project.run("run")
    assert run_and_list_executed_stages() == ["restrict", "report"]
    assert "stage build already done: 17 rows, 8 cases" in caplog.text
    assert "2 cases have a duration of zero or less" in caplog.text
    assert "label=LAVORI/side=above: 3 rows" in caplog.text
    assert run_and_list_executed_stages() == []

    part_file = next(project.out.glob("restricted_log.csv/part-*"))
    part_file.write_bytes(part_file.read_bytes()[:300])
    assert run_and_list_executed_stages() == ["restrict", "report"]
    assert project.values("duration_by_type.csv") == EXPECTED_REPORT

    project.ids.write_text("cig_ted\nC77\n")
    assert run_and_list_executed_stages() == ["restrict", "report"]
    assert (
        project.values("duration_by_type.csv")
        == project.values("threshold_splits/label=LAVORI/side=above")
        == []
    )


def test_ingest_export_merge_deliver_head_and_query_commands(finished, spark, capsys):
    assert [
        finished.run(command) for command in ("ingest", "export", "merge", "deliver")
    ] == [0, 0, 0, 0]
    assert (
        dict(spark.read.parquet(str(finished.out / "AWARDS.parquet")).dtypes)[
            "id_aggiudicazione"
        ]
        == "bigint"
    )
    assert finished.column("sorted_log.csv", "position") == list(map(str, range(1, 17)))
    assert "| added|    8|" in capsys.readouterr().out
    assert (
        finished.run("head", str(finished.catalog / "CONTRACT_END.csv"), "--rows", "2")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "C03" in stdout and "C05" not in stdout
    assert finished.run("query", "clean_tender_notices") == 0
    assert "PA BOLZANO" in capsys.readouterr().out


def test_restrict_filters_by_matched_ids_and_start_and_end_activities(project, caplog):
    notices_dir = project.catalog.parent / "notices"
    notices_dir.mkdir()
    (notices_dir / "1.txt").write_text(
        "Lots C01,C02 and\nC08 (but not xC03, c04 or C050)"
    )
    assert [
        project.run("build"),
        project.run("search", "--texts", str(notices_dir)),
    ] == [0, 0]
    assert sorted(project.column("listed_ids.csv", "cig_ted")) == ["C01", "C02", "C08"]
    options = [
        "--listed-ids",
        str(project.out / "listed_ids.csv"),
        "--first",
        "TENDER_NOTICE",
    ]
    with caplog.at_level(logging.INFO):
        assert project.run("restrict", *options, "--last", "CONTRACT_END") == 0
    assert (
        set(project.column("restricted_log.csv")) == {"C01"}
        and "kept 1 cases with 3 rows" in caplog.text
    )


def test_saved_log_is_enriched_and_exported_as_xes(project):
    reference_tables = {
        "economic_operator": "cig;codice_fiscale\nC01;F1\nC01;F2\nC01;F2\n",
        "work_category": "cig;id_categoria;cod_tipo_categoria\nC01;01;S\nC01;OG3;P\n",
        "contracting_authorities": "codice_fiscale;natura_giuridica_codice\nB1;10\nB1;02\n",
        "TENDER_NOTICE": "cf_amministrazione_appaltante;"
        + SOURCE_FILES["TENDER_NOTICE"].replace("\nC", "\nB1;C"),
    }
    assert project.run("build") == 0
    for name, text in reference_tables.items():
        (project.catalog / f"{name}.csv").write_text(text)
    assert [project.run("enrich"), project.run("export", "--xes")] == [0, 0]
    enriched = project.values("enriched_log.csv")
    assert [row[:-4] for row in enriched] == project.values("event_log.csv")
    assert enriched[0][-4:] == ["B1", "02", "OG3", "2"] and enriched[-1][-4:] == [
        "B1",
        "02",
        "",
        "0",
    ]
    assert (
        sum(
            file.read_text().count("<trace>")
            for file in project.out.glob("log.xes/*.xes")
        )
        == 8
    )


class TestAnotherDomain:
    MAPPING = {
        "main_table": "tickets",
        "case": "id",
        "date_format": "dd/MM/yyyy",
        "events": [
            {
                "name": "OPENED",
                "table": "tickets",
                "time": "opened on",
                "features": ["team.name"],
            },
            {"name": "CALLED", "table": "calls", "time": "day", "case": "ticket"},
            {
                "name": "BILLED",
                "table": "invoices",
                "time": "day",
                "features": ["payer"],
            },
        ],
    }

    @pytest.fixture
    def build(self, spark, tmp_path):
        (tmp_path / "tickets.csv").write_text(
            "id;opened on;team.name\n1;02/01/2020;red\n2;;blue\n"
        )
        (tmp_path / "calls.csv").write_text(
            "ticket;day\n1;01/01/2020\n2;05/01/2020\n3;06/01/2020\n"
        )

        def run_build(**overrides):
            config = parse_config({"log": self.MAPPING | overrides})
            return build_log(
                Catalog(spark, str(tmp_path), config), str(tmp_path / "out")
            ).drop("event_timestamp")

        return run_build

    def test_keeps_all_main_table_cases_when_no_start_event_is_configured(self, build):
        assert collect_sorted_rows(build()) == [
            ("1", "CALLED", "red", None, 2),
            ("1", "OPENED", "red", None, 2),
            ("2", "CALLED", None, None, 1),
        ]

    def test_rejects_missing_column(self, build):
        with pytest.raises(ConfigError, match="table tickets has no column priority"):
            build(keep={"priority": ["high"]})
