"""Default licence texts and notices, used unless the caller supplies their own."""

from collections.abc import Iterator
from itertools import product

# Standard texts and headers of common licences, keyed by SPDX identifier, without their copyright lines.
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version.
"""
TEXTS = {
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GPL_HEADER.format(2),
    "GPL-3.0-or-later": _GPL_HEADER.format(3),
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}

# SHA-256 of the canonical text of long licences, as shipped by Debian. Where present, a second digest omits the
# appendix after "END OF TERMS AND CONDITIONS", and a third also omits that line.
DIGESTS = [
    ("Apache-2.0", "56b24aa84b0f075453d4f74c95e7e47494716bf6add988f90271231be2afbd95"),
    ("Apache-2.0", "9df9c1e1b8ccdb5f535ad1ab99a1be5b3e41a65b8beb99257c6822c19c063135"),
    ("Apache-2.0", "80a2459ae6a7c5506da46f68cf674c485d180aad05a3225e24e67080ce42c57f"),
    (
        "Artistic-1.0-Perl",
        "8fa2adf986b669bfcbc32b4ed472aa99a01439479dcb5519375d389b915a3e4f",
    ),
    ("CC0-1.0", "b786e4dcc533745dd6e8c7df7360071e558b3cc45fb201b53e8afb199f1cd374"),
    (
        "GFDL-1.2-only",
        "04902c1629cdf711a4813ee016f3c6320d7ef1f07f401be74d9c3efd9a01c692",
    ),
    (
        "GFDL-1.3-only",
        "b001519fe012dc75744c57ffe2e5aedc0256b9d2d8d6d57c5690bb50b8c4bb05",
    ),
    (
        "GPL-1.0-only",
        "b3f4c56892b9eca277f2f034353ad37226281152d0988353b8319491ebc156c3",
    ),
    (
        "GPL-1.0-only",
        "c3881d692393dc4246c14072c6c5cf36bddb83cb8e8abf59258951f860d79efb",
    ),
    (
        "GPL-2.0-only",
        "189aa3326bb1b845d7572ed61bf7ce662343a3686239b63356196a994184b25b",
    ),
    (
        "GPL-2.0-only",
        "b7cfa8113d3347077a003344c00a186d9bdf639d727ef0cc82502613a7e77034",
    ),
    (
        "GPL-3.0-only",
        "8ecfa9cda9a1b44c0400967fd69aee5294101d3cc968d71f8c241c30b7fcf3a0",
    ),
    (
        "GPL-3.0-only",
        "20ced912e55197298e9b63d6581fdbda5d01493ab96d97db36ab8db097821169",
    ),
    (
        "LGPL-2.0-only",
        "d00ba603abae17ada13ff056197d683956220fcc32733d3650b9e333f8a816af",
    ),
    (
        "LGPL-2.0-only",
        "e51910dfa420a1956d75db29810f74334443c6635cd800fc7c8cb37200f2b6df",
    ),
    (
        "LGPL-2.1-only",
        "f440884fefee15ad019c3c63249e6aabec73d984e1be00e6cc7317bc8cd2b727",
    ),
    (
        "LGPL-2.1-only",
        "852e2e70df97a9e67867c81c66f0907c4f2cb57dcf848f054c8af1841a41efc7",
    ),
    (
        "LGPL-3.0-only",
        "dd9d0b05045a0707717c8a564402d828c6b7a4e179bddaa594eb6442c9a128f1",
    ),
    ("MPL-1.1", "59313b8ff0c2e921959de5de0658c121db34ab5b89a803a35232902f3dc731dd"),
    ("MPL-2.0", "f63471ed99bb3a859d33ffbe05c57066db2c57829316a0c88332a5d255788d7d"),
]

# Licence aliases used in titles and one-line notices, and the phrases those notices are built from.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["Simplified BSD"],
    "BSD-3-Clause": ["New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}
_GNU_LICENCES = [
    ("AGPL", "Affero General", "3.0"),
    ("GPL", "General", "2.0"),
    ("GPL", "General", "3.0"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"),
]
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENCES = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Text is",
]
_VERBS = ["licensed", "released", "distributed", "available"]
_ARTICLES = ["", "a", "the", "the terms of the"]


def known_licences() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) pairs for every variant of the built-in licence texts and notices."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for licence, text in TEXTS.items():
        for title in (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        ):
            yield licence, f"{title}\n{text}"
    for licence, names in _build_licence_names().items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for name in (licence, *names):
            yield licence, f"License: {name}"
            for subject, verb, article, noun in product(
                _SUBJECTS, _VERBS, _ARTICLES, ["", "license"]
            ):
                yield licence, f"{subject} {verb} under {article} {name} {noun}"


def _build_licence_names() -> dict[str, list[str]]:
    names = dict(_NAMES)
    for acronym, kind, version in _GNU_LICENCES:
        short_version = version.removesuffix(".0")
        title = f"GNU {kind} Public License"
        aliases = [
            f"{acronym}-{version}",
            f"{acronym}v{short_version}",
            f"{title}, version {short_version}",
            f"{title} v{version}",
        ]
        names[f"{acronym}-{version}-only"] = aliases
        names[f"{acronym}-{version}-or-later"] = [
            f"{name} or later" for name in aliases
        ]
    for terms, (version, jurisdiction) in product(_CC_LICENCES, _CC_VERSIONS.items()):
        title = f"Creative Commons {'-'.join(map(_CC_TERMS.get, terms.split('-')))} {version}"
        names[f"CC-{terms}-{version}"] = [title, f"{title} {jurisdiction}"]
    return names
