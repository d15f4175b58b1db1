"""Texts of common software and content licences, and the notices that name them."""

import re
from pathlib import Path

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

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Licence id and the name that notices give it.
NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
}

OPENINGS = ("Licensed under", "Released under", "This work is licensed under", "This software is released under")


#: The university's names in its licence, and what others write there.
HOLDERS = {"name of the University": "name of the copyright holder", "BY THE REGENTS": "BY THE COPYRIGHT HOLDERS", "SHALL THE REGENTS": "SHALL THE COPYRIGHT HOLDER"}


def bsd_licenses(text: str) -> list[tuple[str, str]]:
    """The three-clause licence and the two-clause one, as commonly written."""
    text = text[text.index("Redistribution and use"):]
    general = text
    for name, other in HOLDERS.items():
        general = general.replace(name, other)
    forms = [("BSD-3-Clause", "3", text), ("BSD-3-Clause", "3", general), ("BSD-2-Clause", "2", re.sub(r"(?s)3\. Neither.*?permission\.\n", "", general))]
    forms += [(key, n, re.sub(r"(?m)^[123]\. ", "* ", form)) for key, n, form in forms]
    return [(key, title + rights + form) for key, n, form in forms for title in ("", f"BSD {n}-Clause License\n") for rights in ("", "All rights reserved.\n")]


def full_texts() -> list[tuple[str, str]]:
    """The longer licences, with and without the advice on use after their terms, and with either kind of link."""
    found = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text()
        if path.stem == "BSD-3-Clause":
            found += bsd_licenses(text)
            continue
        end = re.search("END OF TERMS AND CONDITIONS", text)
        forms = {text, text[:end.end()]} if end else {text}
        forms |= {form.replace("http://", "https://") for form in forms}
        found += [(path.stem, form) for form in sorted(forms)]
    return found


def known_licenses() -> list[tuple[str, str]]:
    """(license id, text) of full texts, and of one-sentence notices made of the openings and names."""
    texts = [("MIT", MIT), ("MIT", "MIT License\n" + MIT),
             ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_DISCLAIMER}"),
             ("0BSD", f"{ISC_GRANT}.\n{ISC_DISCLAIMER}"), ("all-rights-reserved", "All rights reserved.")]
    return texts + full_texts() + [(key, f"{opening} {name}") for key, name in NAMES.items() for opening in OPENINGS]
