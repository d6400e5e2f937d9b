"""Default templates for licence detection: the names and standard notices of common licences."""

from typing import Literal, NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a licence.

    A licence ``family`` or ``variant`` name must match in full. A ``notice`` also matches when its
    placeholders are filled in or it has been reworded or truncated.
    """

    label: str
    kind: Literal["family", "variant", "notice"]
    text: str


FAMILIES = (
    Template("gpl", "family", "GNU General Public License"),
    Template("apache", "family", "Apache License"),
    Template("cc-by", "family", "CC BY"),
    Template("mit", "family", "MIT License"),
)

VARIANTS = (
    Template("gpl-2.0", "variant", "GNU General Public License, version 2"),
    Template("gpl-3.0", "variant", "GNU General Public License, version 3"),
    Template("lgpl", "variant", "GNU Lesser General Public License"),
    Template("agpl", "variant", "GNU Affero General Public License"),
    Template("gfdl", "variant", "GNU Free Documentation License"),
    Template("apache-2.0", "variant", "Apache License, Version 2.0"),
    Template("mpl", "variant", "Mozilla Public License"),
    Template("epl", "variant", "Eclipse Public License"),
    Template("bsd", "variant", "BSD License"),
    Template("cc-by", "variant", "Creative Commons Attribution"),
    Template("cc-by-nc", "variant", "CC BY-NC"),
    Template("cc-by-nc", "variant", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "variant", "CC BY-ND"),
    Template("cc-by-nd", "variant", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "variant", "CC BY-SA"),
    Template("cc-by-sa", "variant", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "variant", "CC0 1.0"),
    Template("all-rights-reserved", "variant", "All rights reserved"),
)

_GNU_NOTICE = """is free software; you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# The standard notice that each licence's publisher provides for inclusion in licensed works.
_NOTICE_TEXTS = {
    "gpl": _GNU_NOTICE.format("General"),
    "lgpl": _GNU_NOTICE.format("Lesser General"),
    "agpl": _GNU_NOTICE.format("Affero General"),
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}

NOTICES = tuple(
    Template(label, "notice", text) for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = (*FAMILIES, *VARIANTS, *NOTICES)
