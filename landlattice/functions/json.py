"""Strict JSON parsing."""

from __future__ import annotations

from landlattice.functions.sql import text


def from_json_object(json: str, schema: str) -> str:
    """Parse JSON into a struct of ``value`` and an ``is_object`` flag. Fields with a type mismatch are null.

    Spark's parser ignores trailing content and returns partial results on error. The input is therefore parsed both as
    an object member followed by a sentinel member and as the only element of an array. Only a single complete JSON
    value passes both checks.
    """
    wrapped = f"""concat('{{"value":', {json}, ',"is_object":true}}')"""
    is_single_object = (
        rf"{json} RLIKE r'^\s*\{{' AND json_array_length(concat('[', {json}, ']')) = 1"
    )
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    return f"from_json(IF({is_single_object}, {wrapped}, NULL), {text(f'value {schema}, is_object boolean')}, {options})"
