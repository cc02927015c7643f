"""Serialise conversations as delimited turns, with reversible escaping of control strings."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    The three markers and the ``reserved`` strings are control strings. Within a role or text, they are escaped by
    inserting a backslash after their first character, in addition to any already there. Nothing else is changed.

    The loss mask covers the text of turns in ``learned_roles``, plus their ``turn_end`` if ``learns_to_stop`` is set.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_to_stop: bool = True

    def __post_init__(self) -> None:
        # These checks ensure that no control string can be formed at a text/marker boundary or by escaping.
        first_chars = {control[:1] for control in self.controls}
        for index, control in enumerate(self.controls):
            others = self.controls[:index] + self.controls[index + 1 :]
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or control.startswith(others)
            ):
                raise ValueError(
                    f"{control!r} cannot be told from the other control strings and their escapes"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def _after_opener(self, suffix: str) -> re.Pattern:
        patterns = (
            rf"{re.escape(control[0])}{suffix}(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        return self._after_opener(""), self._after_opener(r"\\")

    def escape(self, text: str) -> str:
        return self._patterns[0].sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub(lambda match: match[0][0], text)

    def format(self, turns: Iterable[Turn]) -> str:
        start, separator, end = self.markers
        return "".join(
            f"{start}{self.escape(role)}{separator}{self.escape(text)}{end}"
            for role, text in turns
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into turns. Inverse of ``format``."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [Turn(*map(self.unescape, turn.split(self.role_end))) for turn in turns]
