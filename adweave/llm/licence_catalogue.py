"""Built-in catalogue of licence texts and notices, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# Licence categories, ordered from least to most restrictive for reuse.
LICENCE_CATEGORIES = ("permissive", "copyleft", "restricted", "reserved")

# Full texts of short licences, and the standard headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
{kind} Public License for more details.

You should have received a copy of the GNU {kind} Public License along with this {work}. If not,
{source}.
"""
_GNU_KINDS = {"AGPL": "Affero General", "GPL": "General", "LGPL": "Lesser General"}
# SPDX identifier suffixes that specify whether later licence versions may be used.
_GNU_SUFFIXES = ("-only", "-or-later")
_FSF = "write to the Free Software Foundation, Inc."
_GNU_LICENCE_LOCATIONS = (
    "see <https://www.gnu.org/licenses/>",
    f"{_FSF}, 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    f"{_FSF}, 51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    f"{_FSF}, 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    f"{_FSF}, 675 Mass Ave, Cambridge, MA 02139, USA",
)


def _format_gnu_header(
    licence: str, work_type: str = "program", location: str = _GNU_LICENCE_LOCATIONS[0]
) -> str:
    family, version = licence.removesuffix(".0").split("-")
    return _GNU_HEADER.format(
        kind=_GNU_KINDS[family], version=version, work=work_type, source=location
    )


FULL_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0": _format_gnu_header("AGPL-3.0"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-3.0": _format_gnu_header("GPL-3.0"),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0": _format_gnu_header("LGPL-3.0"),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
    "Zlib": _ZLIB,
}

# Licence families as (SPDX identifier prefix, category, versions, aliases).
_CC = "Creative Commons Attribution"
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_LICENCE_FAMILIES = (
    ("0BSD", "permissive", (), ("BSD Zero Clause", "Zero-Clause BSD")),
    ("AGPL", "copyleft", ("3.0",), ("GNU AGPL", "GNU Affero General Public")),
    ("Apache", "permissive", ("2.0",), ()),
    ("BSD-2-Clause", "permissive", (), ("2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", "permissive", (), ("3-Clause BSD", "New BSD")),
    ("CC-BY", "permissive", _CC_VERSIONS, (_CC,)),
    ("CC-BY-NC", "restricted", _CC_VERSIONS, (f"{_CC}-NonCommercial",)),
    (
        "CC-BY-NC-ND",
        "restricted",
        _CC_VERSIONS,
        (f"{_CC}-NonCommercial-NoDerivatives",),
    ),
    ("CC-BY-NC-SA", "restricted", _CC_VERSIONS, (f"{_CC}-NonCommercial-ShareAlike",)),
    ("CC-BY-ND", "restricted", _CC_VERSIONS, (f"{_CC}-NoDerivatives",)),
    ("CC-BY-SA", "copyleft", _CC_VERSIONS, (f"{_CC}-ShareAlike",)),
    ("CC0", "permissive", ("1.0",), ("Creative Commons Zero",)),
    ("GPL", "copyleft", ("2.0", "3.0"), ("GNU GPL", "GNU General Public")),
    ("ISC", "permissive", (), ()),
    ("LGPL", "copyleft", ("2.1", "3.0"), ("GNU LGPL", "GNU Lesser General Public")),
    ("MIT", "permissive", (), ()),
    ("MPL", "copyleft", ("2.0",), ("Mozilla Public",)),
    ("Unlicense", "permissive", (), ()),
    ("Zlib", "permissive", (), ()),
)
# Fragments used to generate one-sentence licence notices.
_NOTICE_SUBJECTS = ("", "This work is ", "This project is ", "This software is ")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
_UNVERSIONED_TEMPLATES = ("{name}", "the {name}", "the {name} License")
_VERSIONED_TEMPLATES = (
    "{name} {version}",
    "the {name} {version}",
    "the {name} {version} License",
    "the {name} {version} International License",
    "the {name} License {version}",
    "the {name} License, version {version}",
    "the {name} v{version}",
)


def get_version_prefix_words() -> set[str]:
    """Return the lowercase words that can precede a licence version in a notice."""
    names = (
        n
        for family, _, versions, aliases in _LICENCE_FAMILIES
        if versions
        for n in (family, *aliases)
    )
    return {
        "licence",
        "license",
        "v",
        "version",
        *(re.split("[ -]", n)[-1].lower() for n in names),
    }


def _load_licence_texts(licence: str) -> list[str]:
    """Load a licence from ``licence_texts``, if present, with and without its usage appendix."""
    file = files(__package__) / "licence_texts" / f"{licence}.txt"
    if not file.is_file():
        return []
    text = file.read_text(encoding="utf-8")
    return [text, *re.findall(r"(?s)\A.*END OF TERMS AND CONDITIONS", text)]


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (licence, category, text) for every known full text, SPDX tag and short notice."""
    yield "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    for family, category, versions, aliases in _LICENCE_FAMILIES:
        names = (family, *aliases)
        templates = _VERSIONED_TEMPLATES if versions else _UNVERSIONED_TEMPLATES
        for version in versions or ("",):
            licence = f"{family}-{version}" if version else family
            yield licence, category, f"SPDX-License-Identifier: {licence}"
            version_variants = dict.fromkeys((version, version.removesuffix(".0")))
            notices = product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, templates, names, version_variants
            )
            for subject, verb, template, name, variant in notices:
                yield licence, category, f"{subject}{verb} {template.format(name=name, version=variant)}."
            if licence in FULL_TEXTS:
                yield licence, category, FULL_TEXTS[licence]
            if family in _GNU_KINDS:
                for suffix in _GNU_SUFFIXES:
                    yield licence, category, f"SPDX-License-Identifier: {licence}{suffix}"
                for work_type, location in product(
                    ("program", "library"), _GNU_LICENCE_LOCATIONS
                ):
                    yield licence, category, _format_gnu_header(
                        licence, work_type, location
                    )
            for text in _load_licence_texts(licence):
                yield licence, category, text
