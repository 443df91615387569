"""Versions of task records on worked cases. All sync answers are made up."""

import datetime as dt
from hearth.plans.task_history import content_digest

RESPONSE = "response_id long, source string, resource string, request_key string, fetched_at timestamp, status long, body string"


def answer(number, day, records, entity="items", status=200):
    body = records if records.startswith("<") else f'{{"sync_token": "t{number}", "{entity}": [{records}]}}'
    return number, "task_sync", entity, entity, dt.datetime(2024, 1, day), status, body


def test_content():
    assert content_digest('{"a": 1.0, "b": [1, null]}') == content_digest('{"b": [1, null], "a": 1, "c": null}') != content_digest('{"a": 1, "b": [1]}')
