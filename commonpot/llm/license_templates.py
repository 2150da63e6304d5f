"""Default templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text and its label. A `verbatim` template must match word for word."""

    label: str
    text: str
    verbatim: bool = False


# The names of the three most common licenses.
LICENSE_NAMES = (
    LicenseTemplate("mit", "MIT License", verbatim=True),
    LicenseTemplate("apache", "Apache License", verbatim=True),
    LicenseTemplate("gpl", "General Public License", verbatim=True),
)

# Other short license markers.
SHORT_MARKERS = (
    LicenseTemplate("agpl", "Affero General Public License", verbatim=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", verbatim=True),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache", verbatim=True),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD", verbatim=True),
    LicenseTemplate("cc-by", "CC BY 3.0", verbatim=True),
    LicenseTemplate("cc-by", "CC BY 4.0", verbatim=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", verbatim=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", verbatim=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", verbatim=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", verbatim=True),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", verbatim=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", verbatim=True),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", verbatim=True
    ),
    LicenseTemplate("cc0", "CC0 1.0", verbatim=True),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", verbatim=True),
    LicenseTemplate("lgpl", "Lesser General Public License", verbatim=True),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", verbatim=True),
    LicenseTemplate("mpl", "Mozilla Public License", verbatim=True),
)

# Opening text of standard license grants and notices, fuzzy-matched because minor edits are common.
NOTICES = (
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = LICENSE_NAMES + SHORT_MARKERS + NOTICES
