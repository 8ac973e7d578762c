import json

import pytest

from tendertrace.config import PRESETS, ConfigError, load_config, parse_config
from tendertrace.procurement import PROCUREMENT

OPENED = {"name": "OPENED", "table": "tickets", "time": "opened"}
MAPPING = {"main_table": "tickets", "case": "id", "events": [OPENED]}


@pytest.mark.parametrize("preset", sorted(path.stem for path in PRESETS.glob("*.json")))
def test_presets_load(preset):
    mapping = load_config(preset).log
    assert mapping.start_event == mapping.lifecycle[0]


def test_config_file_merges_with_preset_by_key(tmp_path):
    path = tmp_path / "recent.json"
    path.write_text(
        json.dumps(
            {
                "extends": "procurement",
                "log": {"keep": {"anno_pubblicazione": ["2022"]}},
            }
        )
    )
    config = load_config(str(path))
    assert config.log.keep == {"anno_pubblicazione": ["2022"]}
    assert (config.log.events, config.thresholds) == (
        PROCUREMENT.log.events,
        PROCUREMENT.thresholds,
    )


@pytest.mark.parametrize(
    "text", ["{", "[]", '{"extends": "rules.json"}', '{"extends": "absent"}', "{}"]
)
def test_rejects_invalid_config_files(tmp_path, text):
    (tmp_path / "rules.json").write_text(text)
    with pytest.raises(ConfigError):
        load_config(str(tmp_path / "rules.json"))


@pytest.mark.parametrize(
    "change",
    [
        {"events": []},
        {"events": [OPENED, OPENED]},
        {"events": [{"name": "OPENED", "table": "tickets"}]},
        {"events": [{**OPENED, "time": ["opened", "closed"]}]},
        {"events": [{**OPENED, "features": "team"}]},
        {"events": [{**OPENED, "feature": ["team"]}]},
        {"main_table": "calls"},
        {"start_event": "CLOSED"},
        {"keep": {"year": [2020]}},
        {"drop": {"team": ["none"]}},
    ],
)
def test_rejects_malformed_log_mappings(change):
    parse_config({"log": MAPPING})
    with pytest.raises(ConfigError):
        parse_config({"log": {**MAPPING, **change}})


@pytest.mark.parametrize(
    "section",
    [
        {"text": {"column_types": {"id": "object"}}},
        {"cleaning": {"tickets": {"replacements": {"team": ["old", "new"]}}}},
        {"cleaning": {"tickets": {"prefixes": {"group": "code"}}}},
        {"thresholds": [{"label": "ALL", "contract_type": "A", "amount": "many"}]},
        {"regions": "LAZIO"},
        {"region": ["LAZIO"]},
    ],
)
def test_rejects_malformed_or_unknown_sections(section):
    with pytest.raises(ConfigError):
        parse_config({"log": MAPPING, **section})


def test_features_exclude_reserved_log_column_names():
    mapping = parse_config(
        {
            "log": {
                **MAPPING,
                "events": [{**OPENED, "features": ["event_name", "team", "team"]}],
            }
        }
    ).log
    assert mapping.features == ["team"]
