"""Official licence texts and notices, keyed by SPDX identifier."""

from itertools import product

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

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written
   permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
"""
_APACHE_DISCLAIMER = """
    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under
the License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Full texts of short licences, and the standard headers of long ones.
LICENSE_TEXTS = (
    ("MIT", _MIT),
    ("ISC", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("0BSD", _ISC_GRANT + _ISC_DISCLAIMER),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", _APACHE_GRANT + _APACHE_DISCLAIMER),
    ("GPL-2.0-or-later", _GPL_HEADER.format(2)),
    ("GPL-3.0-or-later", _GPL_HEADER.format(3)),
    ("MPL-2.0", _MPL_HEADER),
)

# Maps each SPDX identifier to the licence's common name and version, if any.
_NAMES = {
    "MIT": ("MIT", ""),
    "ISC": ("ISC", ""),
    "0BSD": ("BSD Zero Clause", ""),
    "BSD-2-Clause": ("Simplified BSD", ""),
    "BSD-3-Clause": ("New BSD", ""),
    "Apache-2.0": ("Apache License", "2.0"),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
    "GPL-2.0": ("GNU General Public License", "2.0"),
    "GPL-3.0": ("GNU General Public License", "3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3.0"),
    "AGPL-3.0": ("GNU Affero General Public License", "3.0"),
    "CC0-1.0": ("Creative Commons Zero", "1.0"),
    "CC-BY-4.0": ("Creative Commons Attribution", "4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike", "4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives", "4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial", "4.0"),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike", "4.0"),
}
_ALL_RIGHTS_RESERVED = "All rights reserved."


def known_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for licences, their title variants and one-line notices."""
    entries = [("LicenseRef-All-Rights-Reserved", _ALL_RIGHTS_RESERVED)]
    for identifier, text in LICENSE_TEXTS:
        titles = ["", f"The {identifier} License ({identifier})"]
        titles += [
            f"{prefix}{name} License"
            for name in _name_variants(identifier)
            for prefix in ("", "The ")
        ]
        for title, rights_notice in product(titles, ("", _ALL_RIGHTS_RESERVED)):
            entries.append((identifier, f"{title}\n{rights_notice}\n{text}"))
    for identifier in _NAMES:
        entries.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        sentences = product(
            ("", "This work is", "This project is"),
            ("licensed under", "released under", "distributed under"),
            ("", "the"),
            _name_variants(identifier),
            ("", "License"),
        )
        entries += [(identifier, " ".join(sentence)) for sentence in sentences]
    return entries


def _name_variants(identifier: str) -> list[str]:
    name, version = _NAMES.get(identifier, (identifier, ""))
    version_forms = product(("", "v", "version"), (version, version.removesuffix(".0")))
    variants = (
        [f"{name} {prefix} {number}" for prefix, number in version_forms]
        if version
        else [name]
    )
    return list(dict.fromkeys([identifier, *variants]))
