"""Default templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. A name must match word for word; a notice may be reworded or truncated."""

    label: str
    text: str
    is_name: bool = False


# The names of the most common licenses.
BASE_NAMES = (
    Template("gpl", "GNU General Public License", is_name=True),
    Template("apache", "Apache License", is_name=True),
    Template("cc-by", "CC BY", is_name=True),
    Template("mit", "MIT License", is_name=True),
)

# Additional license names, and the standard notices recommended by the license stewards.
TEMPLATES = (
    *BASE_NAMES,
    Template("agpl", "GNU Affero General Public License", is_name=True),
    Template("lgpl", "GNU Lesser General Public License", is_name=True),
    Template("gfdl", "GNU Free Documentation License", is_name=True),
    Template("mpl", "Mozilla Public License", is_name=True),
    Template("cc-by", "Creative Commons Attribution", is_name=True),
    Template("cc-by-nc", "CC BY-NC", is_name=True),
    Template("cc-by-nd", "CC BY-ND", is_name=True),
    Template("cc-by-sa", "CC BY-SA", is_name=True),
    Template("reserved", "All rights reserved", is_name=True),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    Template(
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    Template(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
)
