"""Default templates for license scanning, each pairing an SPDX identifier with a common notice text."""

from typing import NamedTuple


class Template(NamedTuple):
    """The reference text of a license notice. A license may have several templates."""

    license: str
    text: str


# One-line notices, and the opening grant of each license's standard header as its steward publishes it.
TEMPLATES = (
    Template(
        "AGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.",
    ),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    Template("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    Template(
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0."),
    Template(
        "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    Template(
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    Template("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    Template("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    Template("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    Template(
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    Template("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    Template(
        "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.",
    ),
    Template(
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    Template(
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    Template(
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "LGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("MIT", "Released under the MIT License."),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
