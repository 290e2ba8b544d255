"""Known licence texts and notices, by licence id. Copyright lines may be left out: they never count."""

from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_3_CLAUSE = BSD_2_CLAUSE.replace("THIS SOFTWARE IS", """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission.

THIS SOFTWARE IS""", 1)

# Licence, file, and the words with which its terms begin and before which they end. Headings and appendices are often
# left out or changed.
LONG_TEXTS = (
    ("Apache-2.0", "Apache-2.0", "1. Definitions.", "END OF TERMS AND CONDITIONS"),
    ("GPL-1.0", "GPL-1", "0. This License", "END OF TERMS AND CONDITIONS"),
    ("GPL-2.0", "GPL-2", "0. This License", "END OF TERMS AND CONDITIONS"),
    ("GPL-3.0", "GPL-3", "0. Definitions.", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.0", "LGPL-2", "0. This License", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.1", "LGPL-2.1", "0. This License", "END OF TERMS AND CONDITIONS"),
    ("LGPL-3.0", "LGPL-3", "This version of the GNU Lesser", None),
    ("MPL-1.1", "MPL-1.1", "1. Definitions.", "EXHIBIT A -"),
    ("MPL-2.0", "MPL-2.0", "1. Definitions", "Exhibit A - Source"),
    ("CC0-1.0", "CC0-1.0", "Statement of Purpose", None),
    ("GFDL-1.2", "GFDL-1.2", "0. PREAMBLE", "ADDENDUM: How"),
    ("GFDL-1.3", "GFDL-1.3", "0. PREAMBLE", "ADDENDUM: How"),
    ("Artistic-1.0", "Artistic", "The intent of this document", "The End"),
)


def terms(file: str, begin: str, end: str | None) -> str:
    """The terms of a licence kept as a file."""
    text = (files("carebridge.llm") / "licence_files" / f"{file}.txt").read_text("utf-8")
    return text[text.index(begin):text.index(end) if end else None]


def _gnu_notice(name: str, version: str) -> str:
    return (f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
            f"Foundation; either version {version} of the License, or (at your option) any later version.")


def _gnu_notices_of_one_version(name: str, version: str) -> tuple[str, ...]:
    terms = f"you can redistribute it and/or modify it under the terms of the GNU {name}"
    return (f"{terms} version {version} as published by the Free Software Foundation",
            f"{terms} as published by the Free Software Foundation; version {version} of the License")


# Licence, name and version in the notices of source files.
GNU_LICENCES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Texts long enough to be known wherever they stand, also amid other words: full licences and the notices of source files.
PASSAGES = (
    ("MIT", MIT),
    ("ISC", ISC),
    ("ISC", ISC.replace("and/or distribute", "and distribute")),
    *((name, variant) for name, text in (("BSD-2-Clause", BSD_2_CLAUSE), ("BSD-3-Clause", BSD_3_CLAUSE))
      for variant in (text, text.replace("1. ", "").replace("2. ", "").replace("3. ", ""))),
    *((name, terms(*place)) for name, *place in LONG_TEXTS),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""),
    *((licence, _gnu_notice(name, version)) for licence, name, version in GNU_LICENCES),
    *((licence, text) for licence, name, version in GNU_LICENCES for text in _gnu_notices_of_one_version(name, version)),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License")'),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file"""),
    *((f"CC-{code}-4.0", f"licensed under {article} Creative Commons {name} 4.0 International License")
      for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))
      for article in ("a", "the")),
)

# Identifiers of the SPDX list, as in the first lines of source files.
SPDX_LINES = tuple((licence, f"SPDX-License-Identifier: {licence}{ending}")
                   for licence in sorted({name for name, _ in PASSAGES})
                   for ending in ("", *(("-only", "-or-later") if "GPL" in licence or "GFDL" in licence else ())))

# Texts that count where they are a whole document, paragraph or line.
KNOWN_TEXTS = (
    *PASSAGES,
    *SPDX_LINES,
    ("MIT", f"The MIT License\n{MIT}"),
    ("MIT", f"MIT License\n{MIT}"),
    ("MIT", "Released under the MIT License."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", f"ISC License\n{ISC}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{BSD_2_CLAUSE}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
)
