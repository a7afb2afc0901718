"""Built-in catalogue of public license texts and common one-sentence notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# The full text of each short license, or the standard header of a long one.
_LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(_ISC_CONDITION),
    "0BSD": _ISC.format(""),
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-2.0-or-later": _GNU_HEADER.format("", 2),
    "GPL-3.0-or-later": _GNU_HEADER.format("", 3),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser ", 3),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero ", 3),
    "MPL-2.0": _MOZILLA_HEADER,
}

# Names used for each license in titles and notices, in addition to its SPDX identifier.
_LICENSE_ALIASES = {
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0-only": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
        "GPL-2.0",
    ],
    "GPL-3.0-only": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
        "GPL-3.0",
    ],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
        "LGPL-3.0",
    ],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPLv3",
        "AGPL-3.0",
    ],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
}

# In a long license, the appendix after this line only explains how to apply it and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def iter_known_licenses() -> Iterator[tuple[str, str]]:
    """Yield ``(license, text)`` for every notice, short license text and long license file.

    Short texts are yielded with and without a title and an "All rights reserved." line.
    """
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for spdx_id in _LICENSE_TEXTS | _LICENSE_ALIASES:
        names = [spdx_id, *_LICENSE_ALIASES.get(spdx_id, [])]
        names += [f"{name} License" for name in names if "License" not in name]
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for article, name in product(("", "the ", "a "), names):
            yield spdx_id, f"Licensed under {article}{name}."
        if spdx_id in _LICENSE_TEXTS:
            titles = [
                "",
                *names,
                f"The {spdx_id} License",
                f"The {spdx_id} License ({spdx_id})",
            ]
            for title, rights_notice in product(titles, ("", "All rights reserved.")):
                yield spdx_id, f"{title}\n{rights_notice}\n{_LICENSE_TEXTS[spdx_id]}"
    yield from _read_license_files()


def _read_license_files() -> Iterator[tuple[str, str]]:
    """Yield each text in ``license_files`` with and without its appendix. Files are named by SPDX identifier."""
    for file in sorted(
        (files("linkrank.llm") / "license_files").iterdir(), key=lambda file: file.name
    ):
        text = file.read_text(encoding="utf-8")
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        for variant in dict.fromkeys((text, terms + end_marker, terms)):
            yield file.name.removesuffix(".txt"), variant
