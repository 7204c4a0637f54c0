"""Texts of common licences and of the notices that refer to longer ones.

Longer licences are files in ``licence_files``, named after the licence.
"""

import re
from importlib.resources import files

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software "
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
    "to whom the Software is furnished to do so, subject to the following conditions:\n\n"
    "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.\n\n"
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
    "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE.")
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted")
_ISC_DISCLAIMER = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO "
    "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT "
    "SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR "
    "ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE.")
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:\n\n"
    "1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.\n\n"
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution.\n\n")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior written "
    "permission.\n\n")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY "
    "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
    "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {name} as published by the Free Software Foundation, either version {version} of "
    "the License, or (at your option) any later version.")
_GNU_ONLY = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU {name} version {version} as published by the Free Software Foundation.")
_GNU = [("GPL", "General Public License", ("1", "2", "3")),
        ("LGPL", "Library General Public License", ("2",)),
        ("LGPL", "Lesser General Public License", ("2.1", "3")),
        ("AGPL", "Affero General Public License", ("3",))]
_APACHE_HEADER = "Licensed under the Apache License, Version 2.0 (the \"License\");"
_MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public"
_MPL_PLACE = "If a copy of the MPL was not distributed with this file, You can obtain one at"


def _gnu_notices() -> list[tuple[str, str]]:
    """The headers that the GNU licences ask for."""
    return [(f"{short}-{version if '.' in version else version + '.0'}",
             header.format(work=work, name=name, version=version))
            for short, name, versions in _GNU for version in versions
            for work in ("program", "library", "file", "software")
            for header in (_GNU_HEADER, _GNU_ONLY)]


def long_licences() -> list[tuple[str, str]]:
    """The licences kept as files, each with and without what follows its terms.

    Copies of the older GNU licences may name the Free Software Foundation's former address.
    """
    out = []
    for file in sorted(files(__package__).joinpath("licence_files").iterdir(), key=lambda f: f.name):
        text, name = file.read_text("utf-8"), file.name.removesuffix(".txt")
        former = re.sub(r"51 Franklin Street?,\s+Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA",
                        "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", text)
        for version in dict.fromkeys((text, former)):
            terms, end, _ = version.partition("END OF TERMS AND CONDITIONS")
            out += [(name, part) for part in dict.fromkeys((version, terms + end, terms))]
    return out


#: (licence, text): each text is matched whole, so a notice in other words is its own entry.
LICENCES = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n\n" + _MIT_GRANT),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice "
            f"appear in all copies.\n\n{_ISC_DISCLAIMER}"),
    ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}"),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", f"{_APACHE_HEADER} you may not use this file except in compliance with the "
                   "License. You may obtain a copy of the License at"),
    ("MPL-2.0", _MPL_HEADER),
    ("MPL-2.0", f"{_MPL_HEADER} License, v. 2.0."),
    ("MPL-2.0", f"{_MPL_HEADER} License, v. 2.0. {_MPL_PLACE} http://mozilla.org/MPL/2.0/."),
    *_gnu_notices(),
    *((name, f"SPDX-License-Identifier: {name}{suffix}") for name in (
        "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
      for suffix in ("", "-only", "-or-later", "+")),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "MPL-1.1", "MPL-2.0", "CC0-1.0", "BSL-1.0",
        "Unlicense", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")),
]
