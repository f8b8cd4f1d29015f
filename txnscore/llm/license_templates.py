"""Templates for common licenses: one-line statements, standard file headers and short full texts."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice template. All ``required`` words must match, as they distinguish it from similar licenses."""

    license: str
    terms: str
    text: str
    required: str = ""


# SPDX identifier, license category, and the names used in one-line statements.
_LICENSE_NAMES = (
    ("MIT", "permissive", ("the MIT License",)),
    ("ISC", "permissive", ("the ISC License",)),
    (
        "Apache-2.0",
        "permissive",
        ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    ),
    ("BSD-2-Clause", "permissive", ("the BSD 2-Clause License",)),
    ("BSD-3-Clause", "permissive", ("the BSD 3-Clause License",)),
    ("MPL-2.0", "copyleft", ("the Mozilla Public License, Version 2.0",)),
    ("GPL-2.0", "copyleft", ("the GNU General Public License, version 2", "the GPLv2")),
    ("GPL-3.0", "copyleft", ("the GNU General Public License, version 3", "the GPLv3")),
    ("LGPL-2.1", "copyleft", ("the GNU Lesser General Public License, version 2.1",)),
    ("LGPL-3.0", "copyleft", ("the GNU Lesser General Public License, version 3",)),
    ("AGPL-3.0", "copyleft", ("the GNU Affero General Public License, version 3",)),
    ("CC0-1.0", "public-domain", ("CC0 1.0",)),
    ("Unlicense", "public-domain", ("the Unlicense",)),
    (
        "CC-BY-4.0",
        "permissive",
        ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        (
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
    ),
    (
        "CC-BY-ND-4.0",
        "no-derivatives",
        (
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ),
    ),
    (
        "CC-BY-NC-4.0",
        "non-commercial",
        (
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ),
    ),
    (
        "CC-BY-NC-SA-4.0",
        "non-commercial",
        (
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ),
    ),
    (
        "CC-BY-NC-ND-4.0",
        "non-commercial",
        (
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ),
    ),
)
_TERMS_BY_LICENSE = {license: terms for license, terms, _ in _LICENSE_NAMES}
_OPTIONAL_WORDS = {"a", "the", "gnu", "license", "license,", "version", "international"}

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
Public License as published by the Free Software Foundation, either version {version} of the License"""
_GNU_FAMILY = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)


def _make_template(license: str, text: str, required: str = "") -> Template:
    return Template(license, _TERMS_BY_LICENSE[license], text, required)


def _make_statement_template(license: str, name: str) -> Template:
    """Build a one-line template that allows any leading verb: licensed, released, distributed, available, etc."""
    text = f"under {name}"
    return _make_template(
        license,
        text,
        " ".join(word for word in text.split() if word.lower() not in _OPTIONAL_WORDS),
    )


TEMPLATES = (
    *(
        _make_statement_template(license, name)
        for license, _, names in _LICENSE_NAMES
        for name in names
    ),
    _make_template("MIT", MIT_TEXT, "sublicense"),
    _make_template("ISC", _ISC_TEXT, "fee"),
    _make_template("BSD-2-Clause", BSD_TWO_CLAUSES),
    _make_template("BSD-3-Clause", f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}", "endorse"),
    _make_template("Apache-2.0", _APACHE_HEADER, "Apache 2"),
    _make_template("MPL-2.0", _MPL_HEADER, "Mozilla 2"),
    _make_template("Unlicense", _UNLICENSE_TEXT, "unencumbered"),
    *(
        _make_template(
            license,
            GNU_HEADER.format(kind=variant, version=version),
            f"{variant} {version}",
        )
        for license, variant, version in _GNU_FAMILY
    ),
    Template(
        "All-Rights-Reserved",
        "proprietary",
        "All rights reserved",
        "All rights reserved",
    ),
)
