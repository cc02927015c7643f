"""Templates for detecting common licences. For wider coverage, pass a list such as SPDX's to ``scan_licenses``."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but without any warranty; without even the
implied warranty of merchantability or fitness for a particular purpose. See the {name} for more details."""


def _build_gnu_templates(name: str, version: str) -> tuple[str, str]:
    return f"Licensed under the {name}, version {version}.", _GNU_NOTICE.format(
        name=name, version=version
    )


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, str]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"Licensed under a Creative Commons {name} 4.0 International License.",
    )


# Common one-line statements and the standard notice or grant for each licence, keyed by SPDX identifier.
LICENSE_TEMPLATES = {
    "MIT": (
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. The software is provided "as is", without warranty of any kind, express
        or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose
        and noninfringement.""",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The
        software is provided "as is" and the author disclaims all warranties with regard to this software including
        all implied warranties of merchantability and fitness.""",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "3"),
    "LGPL-2.1": _build_gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_templates("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_templates("GNU Affero General Public License", "3"),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal Public Domain Dedication.",),
    "Unlicense": (
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
    RIGHTS_RESERVED: ("All rights reserved.",),
}

# Titles of the licences whose full texts are bundled in the ``license_texts`` directory.
FULL_TEXT_TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return a ``license`` and ``text`` row for each built-in template and each licence's SPDX tag."""
    rows = (
        F.struct(F.lit(spdx_id).alias("license"), F.lit(text).alias("text"))
        for spdx_id, templates in LICENSE_TEMPLATES.items()
        for text in (*templates, f"SPDX-License-Identifier: {spdx_id}")
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def builtin_full_texts(spark: SparkSession) -> DataFrame:
    """Return ``license``, ``title`` and ``text`` for licences whose full text is much longer than their notice."""
    folder = resources.files(__package__) / "license_texts"
    rows = (
        F.struct(
            F.lit(spdx_id),
            F.lit(title),
            F.lit((folder / f"{spdx_id}.txt").read_text(encoding="utf-8")),
        )
        for spdx_id, title in FULL_TEXT_TITLES.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF("license", "title", "text")
    )
